"""Scores of texts under a hashed maximum-entropy language model.

The chance of a word is that of its class after the words before it, times that of the word within
its class. The class comes from a softmax over weights that hashed features share: the last word, the
last two together, and each of the second and third last alone. Very frequent words are classes of
their own; all others are classed by how they end. Within a class a word has the weight of its count.

Word counts come from all training texts. The weights are trained by gradient updates: every task
goes through its texts, starting from common weights, and what the tasks changed is averaged.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockfeed.llm.batches import list_column, texts_of
from stockfeed.llm.words import chunks, mix, word_hashes
from stockfeed.session import cut_lineage

#: Classes: the most frequent tokens, one each, and groups of words with like ends.
OWN_CLASSES, END_CLASSES = 24, 24
CLASSES = OWN_CLASSES + END_CLASSES
#: Rows of weights that features are hashed to; rows that are averaged together.
BUCKETS, BLOCK = 1 << 15, 512
#: Words whose counts every task holds. Others are looked up in a join.
HELD_WORDS = 1 << 20
#: Tokens of one gradient update, and the size of its steps.
UPDATE, RATE = 4096, 0.7
#: Tokens of a row of weights whose gradients are added for all rows at once.
TOGETHER = 8
#: Parts of the training texts between which the tasks' weights are averaged.
PASSES = 2
FEATURES = 4
#: The token that ends a text; no word has this hash.
END = 0


@dataclass
class Classes:
    """Frequent tokens in order of their hashes with their class, and per class its counts."""

    frequent: np.ndarray
    place: np.ndarray
    tokens: np.ndarray
    words: np.ndarray

    def of(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if not len(self.frequent):
            return OWN_CLASSES + ends
        at = np.minimum(np.searchsorted(self.frequent, hashes), len(self.frequent) - 1)
        return np.where(self.frequent[at] == hashes, self.place[at], OWN_CLASSES + ends)


def tokens_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and end groups of all tokens, each text's end included, and the tokens of each text."""
    hashes, counts, ends = word_hashes(texts, endings=True)
    hashes = np.maximum(hashes >> np.uint64(1), np.uint64(1)).view(np.int64)
    ends = (mix(ends.astype(np.uint64)) % np.uint64(END_CLASSES)).astype(np.int64)
    stops = np.cumsum(counts)
    return np.insert(hashes, stops, END), np.insert(ends, stops, 0), counts + 1


def features_of(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Rows of weights for each token, from the three tokens before it; texts start after ends."""
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)
    before = []
    for back in (1, 2, 3):
        moved = np.concatenate([np.zeros(min(back, len(hashes)), np.int64), hashes[:-back]])
        before.append(np.where(place >= back, moved, END).view(np.uint64))
    one, two, three = before
    keys = [one, one * np.uint64(3) + mix(two), two, three]
    return np.stack([mix(key + np.uint64(k + 1)) % np.uint64(BUCKETS) for k, key in enumerate(keys)], axis=1).astype(np.int64)


def chances(weights: np.ndarray, bias: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Chance of every class for each row of features."""
    total = weights[rows[:, 0]]
    for k in range(1, rows.shape[1]):
        total += weights[rows[:, k]]
    total += bias
    total -= total.max(axis=1, keepdims=True)
    np.exp(total, out=total)
    total /= total.sum(axis=1, keepdims=True)
    return total


def row_sums(slope: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of weights, and for each the sum of ``slope`` over the tokens that have it.

    Most rows have few tokens, so the first, second and further tokens of all rows are added
    together; what very frequent rows have beyond that is summed row by row.
    """
    flat = rows.ravel().astype(np.uint16 if BUCKETS <= 1 << 16 else np.int64)
    order = np.argsort(flat, kind="stable")
    flat, tokens = flat[order], order // rows.shape[1]
    starts = np.flatnonzero(np.r_[True, flat[1:] != flat[:-1]])
    sizes = np.diff(starts, append=len(flat))
    total = slope[tokens[starts]]
    for k in range(1, TOGETHER):
        more = np.flatnonzero(sizes > k)
        total[more] += slope[tokens[starts[more] + k]]
    for k in np.flatnonzero(sizes > TOGETHER):
        total[k] += slope[tokens[starts[k] + TOGETHER : starts[k] + sizes[k]]].sum(axis=0)
    return flat[starts].astype(np.int64), total


def update(weights: np.ndarray, bias: np.ndarray, steps: np.ndarray, rows: np.ndarray, classes: np.ndarray) -> None:
    """One gradient update from some tokens; ``steps`` holds the squared gradients of each row so far."""
    slope = chances(weights, bias, rows)
    slope[np.arange(len(rows)), classes] -= 1
    changed, total = row_sums(slope, rows)
    steps[changed] += np.einsum("ij,ij->i", total, total)
    weights[changed] -= RATE * total / np.sqrt(steps[changed] / CLASSES + 1e-6)[:, None] / CLASSES**0.5


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_tokens, n_known, train_tokens, base_score and score.

    Tokens are the words, with A-Z as a-z, and the end of each text; null and empty texts have the end
    alone. ``learn`` is a condition on the id that selects the training texts. Both scores are
    log10 probabilities of the whole text: base_score by counts of single tokens, plus one each and
    one for all unseen tokens, score by the model. n_known tokens are among the train_tokens. Rows that repeat an id
    are scored each. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    training = rows.filter("learn").select("text")
    counts = cut_lineage(
        training.mapInArrow(_count, "token long, ending int, many long")
        .groupBy("token")
        .agg(F.sum("many").alias("many"), F.max("ending").alias("ending")),
        "counts",
    )
    total, distinct = counts.agg(F.coalesce(F.sum("many"), F.lit(0)), F.count("*")).first()
    classes = _classes(counts)
    # fewer than HELD_WORDS tokens can be this frequent
    held = counts.filter(F.col("many") * HELD_WORDS > total).select("token", "many").toArrow()
    order = np.argsort(held.column("token").to_numpy())
    sc = docs.sparkSession.sparkContext
    known = sc.broadcast((held.column("token").to_numpy()[order], held.column("many").to_numpy()[order]))
    bias = np.log(classes.tokens + 1.0).astype(np.float32)
    model = sc.broadcast((_train(training, classes, bias), bias, classes))
    base = np.log10(total + distinct + 1.0)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (tokens, many), (weights, bias, classes) = known.value, model.value
        within = np.log10(classes.tokens + classes.words + 1.0)
        logs = np.log10(many + 1.0)
        for batch in batches:
            texts, columns, rare = texts_of(batch.column("text")), [], []
            for _, some in chunks(texts):
                hashes, ends, sizes = tokens_of(some)
                of, features = classes.of(hashes, ends), features_of(hashes, sizes)
                value = -within[of]
                for start in range(0, len(hashes), UPDATE):
                    part = slice(start, start + UPDATE)
                    chance = chances(weights, bias, features[part])
                    value[part] += np.log10(np.maximum(chance[np.arange(len(chance)), of[part]], 1e-30))
                at = np.minimum(np.searchsorted(tokens, hashes), max(0, len(tokens) - 1))
                found = tokens[at] == hashes if len(tokens) else np.zeros(len(hashes), bool)
                counted = np.where(found, logs[at], 0.0) if len(tokens) else np.zeros(len(hashes))
                starts = np.cumsum(sizes) - sizes
                columns.append([sizes, *(np.add.reduceat(x, starts) for x in (found.astype(np.int64), counted, value))])
                rare += [hashes[a:b][~found[a:b]] for a, b in zip(starts, starts + sizes, strict=True)]
            names = ["row", "id", "n_tokens", "found", "counted", "value", "rare"]
            own = np.frombuffer(os.urandom(8 * len(texts)), np.int64)
            merged = [pa.array(np.concatenate(x)) for x in zip(*columns, strict=True)]
            if texts:
                yield pa.RecordBatch.from_arrays([pa.array(own), batch.column("id"), *merged, list_column(rare, pa.int64())], names)

    kind = dict(rows.dtypes)["id"]
    schema = f"row long, id {kind}, n_tokens long, found long, counted double, value double, rare array<long>"
    # ``row`` is drawn at random to name the row, and written before it is used
    scored = cut_lineage(rows.select("id", "text").mapInArrow(score, schema), "scored")
    looked_up = (
        scored.select("row", F.explode("rare").alias("token"))
        .join(counts.select("token", "many"), "token")
        .groupBy("row")
        .agg(F.count("*").alias("more"), F.sum(F.log10(F.col("many") + 1)).alias("more_counted"))
    )
    counted = F.col("counted") + F.coalesce("more_counted", F.lit(0.0))
    return scored.drop("rare").join(looked_up, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("found") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * F.lit(float(base))).alias("base_score"),
        (counted + F.col("value")).alias("score"),
    )


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the tokens in some megabytes of text at a time."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def counted() -> pa.RecordBatch:
        hashes, ends = (np.concatenate(x) for x in zip(*held, strict=True))
        tokens, first, many = np.unique(hashes, return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(tokens), pa.array(ends[first], pa.int32()), pa.array(many, pa.int64())], ["token", "ending", "many"]
        )

    for batch in batches:
        for _, some in chunks(texts_of(batch.column("text"))):
            held.append(tokens_of(some)[:2])
            if sum(len(x) for x, _ in held) > 4_000_000:
                yield counted()
                held.clear()
    if held:
        yield counted()


def _classes(counts: DataFrame) -> Classes:
    top = counts.orderBy(F.desc("many"), "token").limit(OWN_CLASSES).collect()
    own = np.array(sorted((row.token, k) for k, row in enumerate(top)), dtype=np.int64).reshape(-1, 2)
    classes = Classes(own[:, 0], own[:, 1], np.zeros(CLASSES), np.zeros(CLASSES))
    for k, row in enumerate(top):
        classes.tokens[k], classes.words[k] = row.many, 1
    rest = counts.filter(~F.col("token").isin([row.token for row in top])) if top else counts
    for row in rest.groupBy("ending").agg(F.sum("many").alias("many"), F.count("*").alias("words")).collect():
        classes.tokens[OWN_CLASSES + row.ending], classes.words[OWN_CLASSES + row.ending] = row.many, row.words
    return classes


def _train(training: DataFrame, classes: Classes, bias: np.ndarray) -> np.ndarray:
    """Weights after every training text has been used once."""
    weights = np.zeros((BUCKETS, CLASSES), dtype=np.float32)
    sc = training.sparkSession.sparkContext
    for turn in range(PASSES):
        start = sc.broadcast((weights, classes, bias))

        def learn(batches: Iterable[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            common, classes, bias = start.value
            weights, steps = common.copy(), np.zeros(BUCKETS, dtype=np.float32)
            for batch in batches:
                for _, some in chunks(texts_of(batch.column("text"))):
                    hashes, ends, sizes = tokens_of(some)
                    of, features = classes.of(hashes, ends), features_of(hashes, sizes)
                    for k in range(0, len(hashes), UPDATE):
                        update(weights, bias, steps, features[k : k + UPDATE], of[k : k + UPDATE])
            touched = steps > 0
            blocks = [k for k in range(0, BUCKETS, BLOCK) if touched[k : k + BLOCK].any()]
            change = [(weights[k : k + BLOCK] - common[k : k + BLOCK]).tobytes() for k in blocks]
            used = [touched[k : k + BLOCK].astype(np.float32).tobytes() for k in blocks]
            yield pa.RecordBatch.from_arrays(
                [pa.array(blocks, pa.int32()), pa.array(change, pa.binary()), pa.array(used, pa.binary())], ["block", "change", "used"]
            )

        part = training.filter(F.pmod(F.xxhash64("text"), F.lit(PASSES)) == turn)
        schema = "block int, change binary, used binary"
        changes = part.mapInArrow(learn, schema).repartition(BUCKETS // BLOCK, "block").sortWithinPartitions("block")
        for row in changes.mapInArrow(_summed, schema).collect():
            used = np.maximum(1, np.frombuffer(row.used, np.float32))
            weights[row.block : row.block + BLOCK] += np.frombuffer(row.change, np.float32).reshape(BLOCK, CLASSES) / used[:, None]
        start.unpersist()
    return weights


def _summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of what the tasks changed, block by block, from rows sorted by block."""
    block, change, used = None, np.zeros(0, np.float32), np.zeros(0, np.float32)

    def summed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([block], pa.int32()), pa.array([change.tobytes()]), pa.array([used.tobytes()])], ["block", "change", "used"]
        )

    for batch in batches:
        for at, more, by in zip(*(batch.column(k) for k in ("block", "change", "used")), strict=True):
            if at.as_py() != block:
                if block is not None:
                    yield summed()
                block, change, used = at.as_py(), np.zeros(BLOCK * CLASSES, np.float32), np.zeros(BLOCK, np.float32)
            change = change + np.frombuffer(more.as_py(), np.float32)
            used = used + np.frombuffer(by.as_py(), np.float32)
    if block is not None:
        yield summed()
