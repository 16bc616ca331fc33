"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles; a document's sketch keeps its smallest values. Inverted
lists of the kept values bring together documents whose sketches overlap enough, an estimate
from the union of two sketches sorts out most of the rest, and the Jaccard similarity of the full
shingle sets decides.

How groups of any size stay cheap:

* Documents with equal sets form one class and take part once.
* Two similar documents share at least ``_least_overlap`` kept values. So each document enters only
  the lists of its rarest kept values, as many as are needed to meet every such partner. A
  passage that thousands of documents share is frequent and stays out of the lists, unless a
  document consists of little else.
* The lists with the same smallest document form one group. Large groups are cut into blocks, and
  every pair of blocks is compared in one task, which returns a spanning forest, not pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockfeed.llm.batches import list_column, lists_of, sorted_groups, texts_of
from stockfeed.llm.components import connected_components
from stockfeed.llm.words import mix, shingle_sets
from stockfeed.session import cut_lineage

#: Standard deviations by which a sketch may fall short of its expected overlap.
SLACK = 5
#: Documents in a block of a large group, at least and at most, and shingles in it.
BLOCK_ROWS, BLOCK_ROWS_MOST, BLOCK_SHINGLES = 256, 2048, 2_000_000


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    percent: int = 75,
    sketch_size: int = 64,
) -> DataFrame:
    """One row per row of ``docs``: id, n_shingles, component_id and kept.

    Documents are linked when their sets of distinct ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100. component_id is the smallest id that links lead to;
    the document that bears it is kept. A text with fewer words is one shingle. Null or
    empty texts have no shingle and are linked with nothing, nor are rows without an id, which
    are kept. Rows that repeat an id each get a row. Other columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("node"), F.col(text_col).cast("binary").alias("text"))

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(texts_of(batch.column("text")), words))
            marks = [_marks(s) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("node"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([a for a, _ in marks], pa.int64()),
                    pa.array([b for _, b in marks], pa.int64()),
                    list_column([s[:sketch_size] for s in sets], pa.int64()),
                ],
                ["node", "n", "mark_a", "mark_b", "sketch"],
            )

    sketched = cut_lineage(
        rows.mapInArrow(sketch, "node long, n long, mark_a long, mark_b long, sketch array<long>"), "sketches"
    )
    same_set = ["n", "mark_a", "mark_b"]
    classes = cut_lineage(
        sketched.filter("n > 0 and node is not null")
        .groupBy(*same_set)
        .agg(F.min(F.struct("node", "sketch")).alias("first"))
        .select(*same_set, "first.node", "first.sketch"),
        "classes",
    )
    members = _groups(classes, percent, sketch_size)
    links = _links(rows, members, words, percent, sketch_size)
    found = classes.select(*same_set, "node").join(connected_components(links), "node", "left")
    found = found.select(*same_set, F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("node").isNotNull(), F.coalesce("component", "node"))
    return sketched.select("node", *same_set).join(found, same_set, "left").select(
        F.col("node").alias(id_col),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.col("node").eqNullSafe(component).alias("kept"),
    )


def _marks(values: np.ndarray) -> tuple[int, int]:
    """Two sums that tell sets of shingles apart."""
    x = values.view(np.uint64)
    return int(mix(x).sum().view(np.int64)) if len(x) else 0, int(mix(x + np.uint64(1)).sum().view(np.int64)) if len(x) else 0


def _lowest_estimate(percent: int, sketch_size: int) -> float:
    """The estimate that documents of the least similarity fall below about once in a million pairs."""
    share = percent / 100
    return share - SLACK * math.sqrt(share * (1 - share) / sketch_size)


def _least_overlap(percent: int, sketch_size: int) -> Column:
    """Kept values that a document of n shingles shares with every document similar to it."""
    most = max(1, math.floor(sketch_size * _lowest_estimate(percent, sketch_size)))
    return F.least(F.ceil(F.col("n") * percent / 100), F.lit(most)).cast("int")


def _groups(classes: DataFrame, percent: int, sketch_size: int) -> DataFrame:
    """(hub, node, n): documents with a list in common that ``hub`` is the smallest of."""
    kept = classes.select("node", "n", F.explode("sketch").alias("value"))
    frequency = cut_lineage(kept.groupBy("value").agg(F.count("*").alias("many")).filter("many > 1"), "frequency")
    least = _least_overlap(percent, sketch_size)
    rarest = (
        kept.join(frequency, "value")
        .groupBy("node", "n")
        .agg(F.sort_array(F.collect_list(F.struct("many", "value"))).alias("shared"))
        .filter(F.size("shared") >= least)
        .select("node", "n", F.explode(F.slice("shared", F.lit(1), F.size("shared") - least + 1)).alias("entry"))
        .select("node", "n", "entry.value")
    )
    rarest = cut_lineage(rarest, "index")
    lists = rarest.groupBy("value").agg(F.min("node").alias("hub"), F.count("*").alias("many")).filter("many > 1")
    return cut_lineage(
        rarest.join(cut_lineage(lists.select("value", "hub"), "lists"), "value").select("hub", "node", "n").distinct(),
        "members",
    )


def _links(rows: DataFrame, members: DataFrame, words: int, percent: int, sketch_size: int) -> DataFrame:
    """(a, b): links that connect all similar documents of each group."""
    lowest = _lowest_estimate(percent, sketch_size)
    sizes = members.groupBy("hub").agg(F.count("*").alias("many"), F.sum("n").alias("shingles")).filter("many > 1")
    sizes = cut_lineage(sizes, "sizes")
    per_block = F.least(F.greatest(F.col("many") / 16, F.lit(BLOCK_ROWS)), F.lit(BLOCK_ROWS_MOST))
    blocks = F.ceil(F.greatest(F.col("many") / per_block, F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: (j != F.col("own")) | (F.col("blocks") == 1))
    placed = (
        members.join(sizes.select("hub", blocks.alias("blocks")), "hub")
        .withColumn("own", own)
        .select("hub", "node", "own", F.explode(others).alias("other"))
        .select("hub", "node", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )

    def full_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(texts_of(batch.column("text")), words))
            yield pa.RecordBatch.from_arrays([batch.column("node"), list_column(sets, pa.int64())], ["node", "shingles"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["hub", "i", "j"]):
            nodes = group.column("node").to_numpy()
            values, lengths = lists_of(group.column("shingles"))
            a, b = similar(nodes, values, lengths, percent, sketch_size, lowest)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    sets = rows.join(placed.select("node").distinct(), "node", "left_semi").mapInArrow(
        full_sets, "node long, shingles array<long>"
    )
    return (
        placed.join(sets, "node")
        .repartition("hub", "i", "j")
        .sortWithinPartitions("hub", "i", "j")
        .mapInArrow(compare, "a long, b long")
    )


def similar(
    nodes: np.ndarray, values: np.ndarray, lengths: np.ndarray, percent: int, sketch_size: int, lowest: float
) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the similar sets among these: each node with the smallest that it reaches.

    ``values`` holds the sorted shingles of all nodes, ``lengths`` how many each has.
    """
    owner = np.repeat(np.arange(len(nodes)), lengths)
    rank = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    kept = rank < sketch_size
    likely = estimates(values[kept], owner[kept], lengths, sketch_size) >= lowest
    np.fill_diagonal(likely, False)
    some = np.flatnonzero(likely.any(axis=1))
    if not len(some):
        return nodes[:0], nodes[:0]
    place = np.full(len(nodes), -1)
    place[some] = np.arange(len(some))
    of = place[owner]
    shared = overlaps(values[of >= 0], of[of >= 0], len(some))
    sizes = lengths[some].astype(np.float64)
    linked = likely[np.ix_(some, some)] & (100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared))
    nodes = nodes[some]
    first = np.full(len(nodes), -1)
    for at in np.argsort(nodes, kind="stable"):
        if first[at] >= 0:
            continue
        reached = np.array([at])
        while len(reached):
            first[reached] = at
            reached = np.flatnonzero(linked[reached].any(axis=0) & (first < 0))
    apart = nodes != nodes[first]
    return nodes[apart], nodes[first][apart]


def overlaps(values: np.ndarray, owner: np.ndarray, many: int, width: int = 2048) -> np.ndarray:
    """How many values each two different ones of ``many`` owners have in common."""
    order = np.argsort(values, kind="stable")
    ordered, owner = values[order], owner[order]
    column = np.cumsum(np.r_[True, ordered[1:] != ordered[:-1]]) - 1 if len(ordered) else order
    counts = np.bincount(column)
    common = counts[column] > 1 if len(column) else column.astype(bool)
    column, owner = np.unique(column[common], return_inverse=True)[1], owner[common]
    shared = np.zeros((many, many))
    ends = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else -1) + 1 + width, width))
    for k, (start, end) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
        has = np.zeros((many, width), dtype=np.float32)
        has[owner[start:end], column[start:end] - k * width] = 1
        shared += has @ has.T
    return shared


def estimates(values: np.ndarray, owner: np.ndarray, lengths: np.ndarray, sketch_size: int) -> np.ndarray:
    """Estimated Jaccard similarity of each two sets, from the values both sketches cover."""
    many = len(lengths)
    held = np.minimum(lengths, sketch_size)
    ends = np.cumsum(held)
    # a sketch covers all values up to its last one; that of a small set covers every value
    cover = np.where(lengths > sketch_size, values[ends - 1], np.iinfo(np.int64).max)
    below = np.empty((many, many))
    for i, (start, end) in enumerate(zip(ends - held, ends, strict=True)):
        below[i] = np.searchsorted(values[start:end], cover, side="right")
    shared = overlaps(values, owner, many)
    return shared / np.maximum(1, below + below.T - shared)
