"""Text quality by histogram gradient-boosted trees over document statistics.

Statistics cover each whole text. The trees are grown on histograms of a bounded sample of
labelled documents and kept as flat arrays, which numpy walks for a whole batch at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockfeed.llm.batches import list_column, lists_of, texts_of
from stockfeed.llm.words import chunks, word_hashes
from stockfeed.session import cut_lineage

#: Labelled documents that the trees are grown on, at most; a uniform sample by hash of the id.
SAMPLE_ROWS = 20_000

#: Byte classes whose share of the text is a statistic.
CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "newline": b"\n\r",
    "stop": b".,;:?",
    "shout": b"!",
    "bar": b"|",
    "symbol": b"#$%&*+<=>@\\^_`{}~/",
    "quote": b"\"'()[]-",
}
STATISTICS = len(CLASSES) + 8


def document_statistics(texts: list[bytes]) -> np.ndarray:
    """A row of statistics for each text; all are 0 for one without words."""
    rows = []
    classes = np.full(256, len(CLASSES))
    for k, members in enumerate(CLASSES.values()):
        classes[list(members)] = k
    for _, some in chunks(texts):
        hashes, counts = word_hashes(some)
        start = 0
        for text, count in zip(some, counts.tolist(), strict=True):
            words = hashes[start : start + count]
            start += count
            if not count:
                rows.append([0.0] * STATISTICS)
                continue
            size = len(text)
            shares = np.bincount(classes[np.frombuffer(text, np.uint8)], minlength=len(CLASSES) + 1)[:-1] / size
            times = np.unique(words, return_counts=True)[1]
            pairs = words[1:] * np.uint64(3) + words[:-1]
            rows.append(
                [
                    *shares,
                    np.log1p(size),
                    np.log1p(count),
                    size / count,
                    len(times) / count,
                    times.max() / count,
                    np.mean(words[1:] == words[:-1]) if count > 1 else 0.0,
                    len(np.unique(pairs)) / max(1, len(pairs)),
                    text.count(b"\n") / count,
                ]
            )
    return np.array(rows, dtype=np.float32).reshape(len(texts), STATISTICS)


@dataclass
class Trees:
    """Complete binary trees of one depth: node i has the children 2i + 1 and 2i + 2."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of statistics."""
        total = np.full(len(rows), self.start)
        at, inner = np.arange(len(rows)), self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[at, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def grow_trees(
    rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64, ridge: float = 5.0
) -> Trees:
    """Boost ``trees`` trees by the logistic loss, splitting on histograms of ``bins`` quantile bins."""
    inner, many = 2**depth - 1, rows.shape[1]
    start = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    grown = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), start)
    if not len(rows):
        return grown
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins)[1:-1], method="lower")) for f in range(many)]
    codes = np.stack([np.searchsorted(edges[f], rows[:, f], side="left") for f in range(many)], axis=1)
    total = np.full(len(rows), start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = chance - labels, chance * (1 - chance)
        node = np.zeros(len(rows), dtype=np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            for f in range(many):
                cell = (node - first) * bins + codes[:, f]
                g, h = (np.bincount(cell, x, width * bins).reshape(width, bins).cumsum(axis=1) for x in (slope, bend))
                gain = g**2 / (h + ridge) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + ridge) - g[:, -1:] ** 2 / (h[:, -1:] + ridge)
                gain = gain[:, : len(edges[f])]
                top = gain.argmax(axis=1)
                better = gain[np.arange(width), top] > best
                best = np.where(better, gain[np.arange(width), top], best)
                grown.feature[tree, first : first + width][better] = f
                grown.threshold[tree, first : first + width][better] = edges[f][top[better]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), grown.feature[tree][node]] > grown.threshold[tree][node])
        g, h = (np.bincount(node - inner, x, inner + 1) for x in (slope, bend))
        grown.leaf[tree] = -rate * g / (h + ridge)
        total += grown.leaf[tree][node - inner]
    return grown


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    learn: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
    row_col: str | None = None,
) -> DataFrame:
    """One row per row of ``docs``: id and score, the chance that a text has label 1.

    ``row_col`` names a column that is handed on beside the id, to tell rows with the same id apart.

    ``labels`` gives ids their label, 0 or 1; rows without one are left out, and an id with several
    has the larger one. ``learn`` is a condition on the id that limits which labelled documents
    the trees learn from; of those at most ``sample_rows`` are read. Null and empty texts have
    statistics of 0 and a score like all others. Without any label every score is 0.5.
    """
    keys = [id_col, row_col] if row_col else [id_col]
    rows = docs.select(*(F.col(c).cast("long").alias(c) for c in keys), F.col(text_col).cast("binary").alias("text"))
    key_types = ", ".join(f"`{c}` long" for c in keys)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = document_statistics(texts_of(batch.column("text")))
            yield pa.RecordBatch.from_arrays([*map(batch.column, keys), list_column(list(found), pa.float32())], [*keys, "stats"])

    measured = cut_lineage(rows.mapInArrow(measure, f"{key_types}, stats array<float>"), "statistics")
    known = labels.filter(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).cast("long").alias(id_col))
    sample = (
        measured.join(known.agg(F.max(label_col).alias("label")), id_col)
        .filter(learn)
        .select("stats", F.col("label").cast("double"), F.xxhash64(id_col, "stats").alias("place"))
        .orderBy("place")
        .limit(sample_rows)
        .toArrow()
    )
    values = lists_of(sample.column("stats"))[0].reshape(-1, STATISTICS)
    trees = grow_trees(values, sample.column("label").to_numpy())

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = lists_of(batch.column("stats"))[0].reshape(-1, STATISTICS)
            yield pa.RecordBatch.from_arrays([*map(batch.column, keys), pa.array(trees.scores(stats))], [*keys, "score"])

    return measured.mapInArrow(score, f"{key_types}, score double")
