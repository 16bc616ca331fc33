"""Licences of files, from notices in their text and from licence files in the folders above them.

Notices are compared to templates by the cosine of sparse TF-IDF vectors. A licence file covers its
folder and all below it, up to a folder with a licence file of its own; which one covers a file
is found by joining the folders on the file's path with those that hold a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockfeed.session import cut_lineage

#: Short notices, standard headers and the opening passages of the texts of common licences, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the "
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation the "
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:",
    ],
    "BSD-3-Clause": [
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later "
        "version.",
        "GNU General Public License Version 3, 29 June 2007",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later "
        "version.",
        "GNU General Public License Version 2, June 1991",
    ],
    "LGPL-3.0": [
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version.",
        "GNU Lesser General Public License Version 3, 29 June 2007",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "Mozilla Public License Version 2.0",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Creative Commons Attribution 4.0 International Public License",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Creative Commons Attribution-ShareAlike 4.0 International Public License",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Creative Commons Attribution-NonCommercial 4.0 International Public License",
    ],
    "CC0-1.0": [
        "To the extent possible under law, the author has waived all copyright. Released under CC0 1.0 Universal.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "CC0 1.0 Universal",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}
#: Lines with one of these words are compared, and the paragraphs around them; every template has one.
MARKERS = re.compile(r"(?i)licen[cs]e|permission|redistribut|copyright|public\s+domain|spdx|\bcc0\b")
LICENCE_FILE = r"(?i)(^|/)(un)?(licen[cs]e|copying|notice)[^/]*$"
COMMENT = re.compile(r"\s*(?:#|//|/?\*|;|--|%|<!--)")
WORD = re.compile(r"[^\W_]")
TERM = re.compile(r"[a-z]+|\d+(?:\.\d+)*")
LEAST = 0.6


def terms_of(text: str) -> Counter[str]:
    """Words, numbers and pairs of neighbours."""
    terms = TERM.findall(text.lower())
    return Counter([*terms, *map(" ".join, zip(terms, terms[1:], strict=False))])


def paragraph(text: str, start: int, end: int) -> tuple[int, int]:
    """Where the paragraph around a line starts and ends: at a line without words, or between comment and code."""
    comment = bool(COMMENT.match(text, start, end))

    def goes_on(first: int, last: int) -> bool:
        return bool(WORD.search(text, first, last)) and bool(COMMENT.match(text, first, last)) == comment

    while start > 0 and goes_on(before := text.rfind("\n", 0, start - 1) + 1, start - 1):
        start = before
    while end < len(text):
        after = text.find("\n", end + 1)
        after = after if after >= 0 else len(text)
        if not goes_on(end + 1, after):
            break
        end = after
    return start, end


class Matcher:
    """Inverted TF-IDF vectors of the templates."""

    def __init__(self, templates: dict[str, list[str]] = TEMPLATES) -> None:
        texts = [(name, terms_of(text)) for name, variants in templates.items() for text in variants]
        seen = Counter(term for _, terms in texts for term in terms)
        self.weight = {term: 1 + math.log((1 + len(texts)) / (1 + many)) for term, many in seen.items()}
        self.unseen = 1 + math.log(1 + len(texts))
        self.names = [name for name, _ in texts]
        self.lists: dict[str, list[tuple[int, float]]] = {}
        for k, (_, terms) in enumerate(texts):
            length = self._length(terms)
            for term, many in terms.items():
                self.lists.setdefault(term, []).append((k, many * self.weight[term] / length))

    def _length(self, terms: Counter[str]) -> float:
        return math.sqrt(sum((many * self.weight.get(term, self.unseen)) ** 2 for term, many in terms.items()))

    def match(self, passage: str) -> tuple[float, str]:
        """The largest cosine and the licence it belongs to."""
        terms = terms_of(passage)
        sums = Counter({0: 0.0})
        for term, many in terms.items():
            for k, weight in self.lists.get(term, ()):
                sums[k] += many * self.weight[term] * weight
        k = min(sums, key=lambda k: (-sums[k], k))
        return sums[k] / (self._length(terms) or 1), self.names[k]

    def scan(self, text: str) -> tuple[float, str | None]:
        """The best match among the lines of a text that may be notices, alone and with those next to them,
        and the whole paragraphs that they stand in."""
        best: tuple[float, str | None] = (0.0, None)
        block: list[str] = []
        last = covered = -1
        for found in MARKERS.finditer(text):
            if found.start() < last:
                continue
            start = text.rfind("\n", 0, found.start()) + 1
            after = text.find("\n", found.end())
            end = after if after >= 0 else len(text)
            block = [*block, text[start:end]] if start == last + 1 else [text[start:end]]
            last = end
            passages = {block[-1], "\n".join(block[-12:])}
            if start > covered:
                first, covered = paragraph(text, start, last)
                passages.add(text[first:covered])
            for passage in passages:
                best = max(best, self.match(passage), key=lambda x: x[0])
        return best


def scan_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text", least: float = LEAST) -> DataFrame:
    """One row per row of ``files``: path, license, score, and license_path, the file that says so.

    A file has the licence of its own notice if the cosine is at least ``least``. Otherwise it has that of
    the nearest folder above with a licence file; of several files there the best match counts, then the
    first path. Files that neither covers, and those without a path or notice, have null. Null texts are
    empty; rows that repeat a path are scanned each. Other columns are not read.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher()
        for batch in batches:
            found = [matcher.scan(x or "") for x in batch.column("text").to_pylist()]
            found = [(score, name if score >= least else None) for score, name in found]
            scores, names = pa.array([x for x, _ in found], pa.float64()), pa.array([x for _, x in found], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("path"), names, scores], ["path", "license", "score"])

    rows = files.select(F.col(path_col).cast("string").alias("path"), F.col(text_col).cast("string").alias("text"))
    scanned = cut_lineage(
        rows.mapInArrow(scan, "path string, license string, score double").withColumn("folder", F.regexp_extract("path", r"^(.*)/", 1)),
        "notices",
    )
    first = Window.partitionBy("folder").orderBy(F.desc("score"), "path")
    covering = (
        scanned.filter(F.col("license").isNotNull() & F.col("path").rlike(LICENCE_FILE))
        .withColumn("place", F.row_number().over(first))
        .filter("place = 1")
        .select(F.col("folder").alias("above"), F.struct("license", "score", "path").alias("by"))
    )
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda k: F.array_join(F.slice(parts, 1, k), "/"))
    folders = scanned.filter(F.col("license").isNull()).select("folder").distinct().select("folder", F.explode(above).alias("above"))
    nearest = folders.join(covering, "above").groupBy("folder").agg(F.max_by("by", F.length("above")).alias("by"))
    own = F.col("license").isNotNull()
    return scanned.join(cut_lineage(nearest, "folders"), "folder", "left").select(
        F.col("path").alias(path_col),
        F.when(own, F.col("license")).otherwise(F.col("by.license")).alias("license"),
        F.when(own, F.col("score")).otherwise(F.col("by.score")).alias("score"),
        F.when(own, F.col("path")).otherwise(F.col("by.path")).alias("license_path"),
    )
