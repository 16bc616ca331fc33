"""Nearest vectors by largest inner product, through low-dimensional stable projections.

One more component gives all vectors the same length, so that the largest inner product is the
smallest distance. Gaussian projections to a few dimensions keep distances in a known way: the squared
projected distance over the squared true one has a chi-square distribution. A kd-tree over the projected
vectors yields candidates in the order of their projected distance. They are verified by their true
inner products until any vector still to come would be one of the nearest with little chance only.

The upper part of the tree deals the vectors to blocks, each of which has the rest of the tree for its part of the
projected space. A query is searched in its own block first. What it finds there tells how far away a
nearer vector may lie, and the query goes on to the blocks within that distance alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockfeed.llm.batches import list_column, lists_of, sorted_groups
from stockfeed.session import cut_lineage

#: Vectors in one block, and in each leaf of its tree; queries that are searched together; vectors that the blocks are fitted to.
TREE_ROWS, LEAF_ROWS, QUERY_ROWS, SAMPLE_ROWS = 4096, 64, 4096, 50_000
#: Parts of the rows with equal vectors that are ranked apart, so that a very common vector needs no single task.
EQUAL_PARTS = 64

FOUND = "query_id long, v array<double>, ids array<long>, scores array<double>, verified long"


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    dims: int = 8,
    chance: float = 0.92,
    seed: int = 0,
    tree_rows: int = TREE_ROWS,
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: query_id, rank, id, score and verified.

    Queries are the rows that ``is_query`` holds for; a query's own id is no candidate. Each of the
    nearest is found with a probability of about ``chance`` at least. Equal scores go by the smaller
    id. Vectors that are null, zero, of another length than most, or that hold null or non-finite components take no
    part, nor do rows without an id; of rows that repeat an id the largest vector counts. ``verified`` is how many
    inner products the query took, which falls with the structure that the vectors have.

    The blocks are fitted to a sample of SAMPLE_ROWS vectors at most; all vectors are dealt to them.
    """
    values = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    rows = (
        vectors.select(F.col(id_col).cast("long").alias("id"), values.alias("v"), is_query.alias("asks"))
        .filter(F.col("id").isNotNull() & F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < math.inf)))
        .filter(F.exists("v", lambda x: x != 0))
        .groupBy("id")
        .agg(F.max("v").alias("v"), F.max("asks").alias("asks"))
    )
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    sizes = rows.groupBy(F.size("v").alias("size")).agg(F.count("*").alias("many"), F.max(square).alias("longest"))
    common = sizes.orderBy(F.desc("many"), "size").first()
    size, many, longest = common or (1, 1, 1.0)
    rows = rows.filter(F.size("v") == size)
    space = Projection(np.random.default_rng(seed).standard_normal((size + 1, dims)), math.sqrt(longest))
    bound = chi_square_quantile(chance, dims)

    def projected(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = lists_of(batch.column("v"))[0].reshape(-1, size)
            yield pa.RecordBatch.from_arrays([list_column(list(space.of(points)), pa.float64())], ["place"])

    sample = rows.select("v").sample(min(1.0, SAMPLE_ROWS / many), seed).limit(2 * SAMPLE_ROWS).mapInArrow(projected, "place array<double>")
    places = lists_of(sample.toArrow()["place"])[0].reshape(-1, dims)
    blocks = Blocks(places, math.ceil(many / tree_rows))

    def dealt(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = space.of(lists_of(batch.column("v"))[0].reshape(-1, size))
            columns = [pa.array(blocks.of(places), pa.int32()), batch.column("id"), batch.column("v"), list_column(list(places), pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["block", "id", "v", "place"])

    kinds = "block int, id long, v array<double>, place array<double>"
    candidates = cut_lineage(_few_of_equal(rows, k + 1).mapInArrow(dealt, kinds), "vectors")
    edges = [f(F.get("place", F.lit(i))) for f in (F.min, F.max) for i in range(dims)]
    boxes = np.array([tuple(r) for r in candidates.groupBy("block").agg(*edges).collect()], dtype=float).reshape(-1, 2 * dims + 1)
    numbers, low, high = boxes[:, 0].astype(np.int32), boxes[:, 1 : dims + 1], boxes[:, dims + 1 :]

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query once for every other block that may hold one of its nearest."""
        for batch in batches:
            queries = lists_of(batch.column("v"))[0].reshape(-1, size)
            scores = [x or [] for x in batch.column("scores").to_pylist()]
            least = np.array([x[-1] if len(x) == k else -np.inf for x in scores])
            places = space.of_queries(queries)
            own = blocks.of(places)
            near = [np.flatnonzero((_gaps(places[i], low, high) <= space.farthest(queries[i], least[i]) * bound) & (numbers != own[i]))
                    for i in range(batch.num_rows)]
            block, row = np.concatenate(near), np.repeat(np.arange(len(near)), [len(x) for x in near])
            for start in range(0, len(row), QUERY_ROWS):
                some = row[start : start + QUERY_ROWS]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers[block[start : start + QUERY_ROWS]]), batch.column("query_id").take(pa.array(some)),
                     batch.column("v").take(pa.array(some)), pa.array(least[some])], ["block", "id", "v", "least"])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, held = None, None
        for group in sorted_groups(batches, ["block", "part"]):
            ids, points = group.column("id").to_numpy(), lists_of(group.column("v"))[0].reshape(-1, size)
            block = group.column("block")[0].as_py()
            if group.column("part")[0].as_py() == 0:
                tree, held = ProjectedTree(ids, points, space), block
                continue
            if held != block:  # no candidate lies where the query does
                tree, held = ProjectedTree(ids[:0], points[:0], space), block
            found = [tree.nearest(*query, k, bound) for query in zip(ids, points, group.column("least").to_numpy(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), list_column(list(points), pa.float64()), list_column([x[0] for x in found], pa.int64()),
                 list_column([x[1] for x in found], pa.float64()), pa.array([x[2] for x in found], pa.int64())],
                ["query_id", "v", "ids", "scores", "verified"])

    def searched(queries: DataFrame) -> DataFrame:
        part = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(math.ceil(many / QUERY_ROWS))).cast("int") + 1
        both = candidates.select("block", F.lit(0).alias("part"), "id", "v", F.lit(0.0).alias("least")).unionByName(
            queries.select("block", part.alias("part"), "id", "v", "least"))
        return both.repartition(len(numbers) or 1, "block").sortWithinPartitions("block", "part").mapInArrow(search, FOUND)

    def at_home(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = blocks.of(space.of_queries(lists_of(batch.column("v"))[0].reshape(-1, size)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(own, pa.int32()), batch.column("id"), batch.column("v"), pa.array(np.full(len(own), -np.inf))], ["block", "id", "v", "least"])

    asked = "block int, id long, v array<double>, least double"
    first = cut_lineage(searched(rows.filter("asks").select("id", "v").mapInArrow(at_home, asked)), "near")
    found = first.unionByName(cut_lineage(searched(first.mapInArrow(spread, asked)), "far")).drop("v")
    verified = found.groupBy("query_id").agg(F.sum("verified").alias("verified"))
    each = found.select("query_id", F.explode(F.arrays_zip("ids", "scores")).alias("x")).select("query_id", F.col("x.ids").alias("id"), F.col("x.scores").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = each.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.join(verified, "query_id").select("query_id", "rank", F.col("id").alias(id_col), "score", "verified")


def _few_of_equal(rows: DataFrame, most: int) -> DataFrame:
    """All vectors, but of equal ones only the ``most`` with the smallest ids, as no search can return more of them."""
    same = F.xxhash64("v")
    part = F.pmod(F.xxhash64("id"), F.lit(EQUAL_PARTS))
    for keys in ([same, F.col("v"), part], [same, F.col("v")]):
        rows = rows.withColumn("nth", F.row_number().over(Window.partitionBy(*keys).orderBy("id"))).filter(F.col("nth") <= most)
    return rows.select("id", "v")


def _gaps(place: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distances from a place to boxes."""
    gaps = np.maximum(0, np.maximum(low - place, place - high))
    return np.einsum("ij,ij->i", gaps, gaps)


class Projection:
    """Projects vectors, made equally long by one more component."""

    def __init__(self, axes: np.ndarray, longest: float) -> None:
        self.axes, self.longest = axes, longest

    def of(self, points: np.ndarray) -> np.ndarray:
        missing = np.sqrt(np.maximum(0, self.longest**2 - np.einsum("ij,ij->i", points, points)))
        return np.column_stack([points, missing]) @ self.axes

    def of_queries(self, queries: np.ndarray) -> np.ndarray:
        """Queries are stretched to the same length instead, which leaves the order of their inner products."""
        lengths = np.sqrt(np.einsum("ij,ij->i", queries, queries))
        return np.column_stack([queries * (self.longest / lengths)[:, None], np.zeros(len(queries))]) @ self.axes

    def farthest(self, query: np.ndarray, score: float) -> float:
        """Squared distance of a vector with this inner product."""
        return max(0.0, 2 * self.longest**2 - 2 * score * self.longest / math.sqrt(query @ query)) + 1e-9 * self.longest**2


class Blocks:
    """The upper part of the kd-tree: halves the places of a sample until there are enough blocks."""

    def __init__(self, places: np.ndarray, many: int) -> None:
        self.cuts: list[tuple[int, float, int, int]] = []  # axis, value, and the nodes below and from it on; a block has axis -1
        todo = [(places, many, -1, 0)]
        while todo:
            rows, wanted, parent, side = todo.pop()
            if parent >= 0:
                node = list(self.cuts[parent])
                node[2 + side] = len(self.cuts)
                self.cuts[parent] = tuple(node)
            axis = int(np.ptp(rows, axis=0).argmax()) if len(rows) else 0
            values = np.unique(rows[:, axis]) if len(rows) else rows
            if wanted < 2 or len(values) < 2:
                self.cuts.append((-1, 0.0, 0, 0))
                continue
            value = max(float(np.median(rows[:, axis])), float(values[1]))
            below = rows[:, axis] < value
            todo += [(rows[below], wanted // 2, len(self.cuts), 0), (rows[~below], wanted - wanted // 2, len(self.cuts), 1)]
            self.cuts.append((axis, value, 0, 0))

    def of(self, places: np.ndarray) -> np.ndarray:
        """The block of each place."""
        found = np.zeros(len(places), np.int32)
        todo = [(0, np.arange(len(places)))]
        while todo:
            node, rows = todo.pop()
            axis, value, low, high = self.cuts[node]
            if axis < 0:
                found[rows] = node
            elif len(rows):
                below = places[rows, axis] < value
                todo += [(low, rows[below]), (high, rows[~below])]
        return found


class ProjectedTree:
    """A kd-tree over projected vectors whose leaves are visited from near to far."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, space: Projection, leaf_rows: int = LEAF_ROWS) -> None:
        self.space = space
        projected = space.of(points)
        leaves, todo = [], [np.arange(len(ids))] if len(ids) else []
        while todo:
            rows = todo.pop()
            if len(rows) <= leaf_rows:
                leaves.append(rows)
                continue
            axis = np.ptp(projected[rows], axis=0).argmax()
            half = np.argpartition(projected[rows, axis], len(rows) // 2)
            todo += [rows[half[: len(rows) // 2]], rows[half[len(rows) // 2 :]]]
        order = np.concatenate(leaves) if leaves else np.arange(0)
        self.ids, self.points = ids[order], points[order]
        self.starts = np.cumsum([0, *map(len, leaves)])
        dims = projected.shape[1]
        self.low = np.array([projected[x].min(axis=0) for x in leaves]).reshape(-1, dims)
        self.high = np.array([projected[x].max(axis=0) for x in leaves]).reshape(-1, dims)

    def nearest(self, own: int, query: np.ndarray, least: float, k: int, bound: float) -> tuple[np.ndarray, np.ndarray, int]:
        """Ids and inner products of the ``k`` nearest other vectors verified before the stop, and how many were verified.

        Vectors below the score ``least`` are of no use to the query.
        """
        place = self.space.of_queries(query[None])[0]
        gaps = _gaps(place, self.low, self.high)
        order = np.argsort(gaps)
        ids, scores = self.ids[:0], np.zeros(0)
        at, step, verified = 0, 4, 0
        while at < len(order):
            worst = max(least, scores[-1]) if len(ids) == k else least
            reach = self.space.farthest(query, worst) * bound if worst > -np.inf else np.inf
            if gaps[order[at]] > reach:
                break
            spans = [slice(self.starts[x], self.starts[x + 1]) for x in order[at : at + step]]
            some = np.concatenate([self.ids[x] for x in spans])
            products = np.concatenate([self.points[x] @ query for x in spans])
            verified += len(some)
            useful = (products >= worst) & (some != own)
            ids, scores = np.concatenate([ids, some[useful]]), np.concatenate([scores, products[useful]])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            at, step = at + step, min(64, step * 2)
        return ids, scores, verified


def chi_square_quantile(chance: float, dims: int) -> float:
    """The value that a chi-square variable of an even number of degrees of freedom stays below with ``chance``."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        term = total = math.exp(-middle / 2)
        for i in range(1, dims // 2):
            term *= middle / 2 / i
            total += term
        low, high = (middle, high) if 1 - total < chance else (low, middle)
    return high
