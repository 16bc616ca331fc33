"""Phrases against a plain count of every word sequence, and the summaries they rest on."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from stockfeed.llm.phrases import Summary, collocations, frequent_sequences

SCHEMA = "doc_id long, text string, lang string, words int, phrase string, count long"
LEAST = 12


def _rows():
    """Made-up texts in which some phrases repeat, in three languages, one of them null."""
    rng = random.Random(3)
    words = ["Aa", "b", "cé", "d-d", "ee", "f", "gg"]
    rows = []
    for i in range(150):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t ", ", ", ".\n"]) for _ in range(rng.randint(0, 60)))
        rows.append((i, text + rng.choice(["", "new york city hall", "b b b b b b b"]), rng.choice(["en", "de", None]), 1, "x", 2))
    rows += [(200, None, "en", 1, "x", 2), (201, "", None, 1, "x", 2), (202, " \n;", "", 1, "x", 2), rows[0], rows[0]]
    return rows + [(203, "long text " * 40_000, "fr", 1, "x", 2)]


def _counts(rows):
    found = {}
    for _, text, lang, *_ in rows:
        mine = found.setdefault(lang or ("und" if lang is None else ""), Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            mine[()] += len(words)
            mine.update(tuple(words[i : i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    return found


def _expected(counts, top):
    rows = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= LEAST}
        scored = []
        for p, a in frequent.items():
            cuts = [(1000 * a * f[()] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            inside = any(len(q) > len(p) and b >= a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in frequent.items())
            if not inside:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, f[()], -score))
    return sorted(rows)


@pytest.mark.parametrize("top", [2000, 5])
def test_collocations_equal_a_plain_count(spark, top):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert sorted(map(tuple, collocations(docs, LEAST, top=top).collect())) == _expected(_counts(rows), top)


def test_frequent_sequences(spark):
    rows = _rows()
    got = frequent_sequences(spark.createDataFrame(rows, SCHEMA).repartition(4), LEAST).collect()
    want = {(lang, " ".join(p), len(p), a) for lang, f in _counts(rows).items() for p, a in f.items() if a >= LEAST or (not p and a)}
    assert {(r.lang, r.phrase, r.words, r["count"]) for r in got} == want and len(got) == len(want)
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_merged_summaries_keep_every_frequent_value():
    rng = np.random.default_rng(1)
    stream = np.minimum(rng.zipf(1.3, 300_000), 2**40).astype(np.uint64)
    whole, capacity = Summary(500), 500
    for part in np.array_split(stream, 30):
        own = Summary(capacity)
        for some in np.array_split(part, 4):
            own.add(*np.unique(some, return_counts=True))
        whole.add(*own.reduce(), own.lost)
    values, counts = whole.reduce()
    held = dict(zip(values.tolist(), counts.tolist()))
    assert len(held) <= capacity and 0 < whole.lost <= len(stream) / (capacity + 1)
    for value, count in zip(*(x.tolist() for x in np.unique(stream, return_counts=True))):
        assert held.get(value, 0) <= count <= held.get(value, 0) + whole.lost
