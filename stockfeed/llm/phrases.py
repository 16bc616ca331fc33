"""Phrases of several words that occur together far more often than their parts suggest.

Every frequent word sequence has to be found among all sequences, most of which are rare. Each task
counts the hashes of its sequences, a partition merges the counts of its share of the hashes into a
Misra-Gries summary, and what a summary still holds is counted exactly in a second pass over the
texts. Words come first, then pairs of frequent words, then longer sequences of frequent pairs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockfeed.llm.batches import texts_of
from stockfeed.llm.words import chunks, mix, span_hashes
from stockfeed.session import broadcast_if_small, cut_lineage

NO_LANG = "und"
# Lengths of the sequences that are counted together, each round using what the last one found.
ROUNDS = ((1, 1), (2, 2), (3, None))
# Counters of a summary for each one that its mass and the threshold ask for. More of them leave
# fewer rare sequences to count again.
SPARE = 8
HELD = 1 << 21
HELD_PHRASES = 300_000
TEXT_BYTES = 1 << 21
RANK_BUCKETS = 64

_BLANK, _CUT = 1, 2
_KINDS = np.zeros(256, np.uint8)
_KINDS[[9, 32]] = _BLANK
_KINDS[[10, 11, 12, 13, *b".,;:!?"]] = _CUT
_STEP = np.uint64(0x9E3779B97F4A7C15)


def collocations(docs: DataFrame, threshold: int = 100, longest: int = 5, top: int = 2000,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` is how often the phrase occurs, ``n`` how many words the language has. A cut splits the
    phrase into parts that occur ``l`` and ``r`` times, and 1000 * a * n / (l * r), rounded down, is the
    score of its weakest cut, the first of them on a tie. Phrases that only occur inside a longer one
    are left out. Scores order the phrases, then ``a``, then the bytes of the phrase. Nulls, empty texts
    and repeated rows are treated as in :func:`frequent_sequences`; without texts there are no phrases.
    """
    counted = cut_lineage(frequent_sequences(docs, threshold, longest, text_col, lang_col), "sequences")
    totals = counted.filter("words = 0").select("lang", F.col("count").alias("n"))
    phrases = counted.filter("words > 1").withColumnRenamed("count", "a")
    part = counted.filter("words > 0").select("lang", "phrase", "count")

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    words = F.split("phrase", " ")
    cuts = cuts.select("*", _joined(words, F.lit(1), F.col("cut")).alias("first"),
                       _joined(words, F.col("cut") + 1, F.col("words") - F.col("cut")).alias("rest"))
    for side, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(part.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    wide = {c: F.col(c).cast("decimal(18,0)") for c in "alrn"}
    scored = cuts.join(broadcast_if_small(totals), "lang").withColumns(
        {"above": wide["a"] * wide["n"] * F.lit(1000), "below": wide["l"] * wide["r"]})
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct(F.expr("above div below").alias("score"), "cut", "l", "r")).alias("weakest"))

    inner = phrases.filter("words > 2").select(
        "lang", "a", "words", words.alias("all"), F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
    inner = inner.select("lang", "a", "all", "size", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("at"))
    inner = inner.groupBy("lang", _joined(F.col("all"), F.col("at"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    left = weakest.join(inner, ["lang", "phrase"], "left").filter("longer is null or longer < a")
    return _first_of_each(left.select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"), top)


def _joined(words: Column, start: Column, size: Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def _first_of_each(phrases: DataFrame, top: int) -> DataFrame:
    """The best phrases of each language, first within buckets, so that no task sorts a whole language."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    bucket = F.pmod(F.xxhash64("phrase"), F.lit(RANK_BUCKETS))
    some = phrases.withColumn("rank", F.row_number().over(Window.partitionBy("lang", bucket).orderBy(*order)))
    some = some.filter(F.col("rank") <= top)
    some = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return some.filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def frequent_sequences(docs: DataFrame, threshold: int = 100, longest: int = 5,
                       text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Every sequence of up to ``longest`` words that occurs at least ``threshold`` times in a language.

    Columns: lang, phrase (its words joined by a space), words and count. A row with no words and an
    empty phrase has the number of all words of the language. A-Z count as a-z; words are separated by spaces and
    tabs, and no sequence crosses a line end or one of . , ; : ! ?. Overlapping occurrences all count.
    Null texts have no words, a null language counts as 'und', and repeated rows count each time.
    Other columns are not read.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANG)).alias("lang"),
                        F.col(text_col).cast("string").cast("binary").alias("text"))
    found: list[DataFrame] = []
    known = None
    for first, last in ROUNDS:
        last = min(last or longest, longest)
        if first > last:
            break
        counts = texts.mapInArrow(partial(_partial_counts, first=first, last=last, known=known, parts=parts),
                                  "part int, data boolean, mass long, hashes binary, counts binary")
        merged = counts.repartition("part").sortWithinPartitions("part", "data").mapInArrow(
            partial(_survivors, threshold=threshold), "hash long")
        found.append(cut_lineage(merged, "survivors"))
        known = hash_filter(reduce(DataFrame.unionByName, found))
    exact = texts.mapInArrow(partial(_phrases, last=longest, known=known, parts=parts),
                             "part int, lang array<string>, phrase array<string>, words array<int>, count array<long>")
    total = exact.repartition("part").mapInArrow(_added, "lang string, phrase string, words int, count long")
    return total.filter((F.col("count") >= threshold) | (F.col("words") == 0))


def hash_filter(hashes: DataFrame, bits_each: int = 16, most: int = 26) -> Broadcast:
    """Which hashes may be among those given: each of them sets the bits named by its first and its last bits.

    The filter has at most 2 ** ``most`` bits (8 MB). With more hashes than fit, it lets more others
    pass, which are then counted in vain; it never leaves out one of those given.
    """
    spark = hashes.sparkSession
    size = min(most, max(16, (hashes.count() * bits_each).bit_length()))
    places = F.array(F.shiftrightunsigned("hash", 64 - size), F.col("hash").bitwiseAND((1 << size) - 1))
    words = hashes.select(F.explode(places).alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits"))
    table = words.toArrow()
    bits = np.zeros(1 << (size - 6), np.uint64)
    bits[table["word"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return spark.sparkContext.broadcast((size, bits))


def _may_have(known: Broadcast, hashes: np.ndarray) -> np.ndarray:
    """Places of the hashes that pass the filter."""
    size, bits = known.value

    def is_set(place: np.ndarray) -> np.ndarray:
        return (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)

    first = np.flatnonzero(is_set(hashes >> np.uint64(64 - size)))
    return first[is_set(hashes[first] & np.uint64((1 << size) - 1))]


class Summary:
    """A Misra-Gries summary: at most ``capacity`` values with counts, each too low by at most ``lost``.

    Once more values are held, all counts fall by that of the first value beyond the capacity. Each fall
    takes as much from more than ``capacity`` values, so ``lost`` stays below the mass divided by the
    capacity. Summaries merge by adding up what they hold and what they lost.
    """

    def __init__(self, capacity: int) -> None:
        self.capacity, self.lost = capacity, 0
        self.held = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        self.waiting = 0

    def add(self, values: np.ndarray, counts: np.ndarray, lost: int = 0) -> None:
        self.held.append((values, counts))
        self.waiting += len(values)
        self.lost += lost
        if self.waiting > max(self.capacity, 1 << 16):
            self.reduce()

    def reduce(self) -> tuple[np.ndarray, np.ndarray]:
        values, counts = (np.concatenate(x) for x in zip(*self.held))
        order = np.argsort(values)
        values, counts = values[order], counts[order]
        starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])
        values, counts = values[starts], np.add.reduceat(counts, starts) if len(starts) else counts
        if len(values) > self.capacity:
            fall = int(-np.partition(-counts, self.capacity)[self.capacity])
            self.lost += fall
            values, counts = values[counts > fall], counts[counts > fall] - fall
        self.held, self.waiting = [(values, counts)], 0
        return values, counts


class Words:
    """The words of some texts: hashes that differ between languages, byte spans, and pieces they stand in."""

    def __init__(self, texts: Sequence[bytes], langs: Sequence[str]) -> None:
        self.data = b"\n".join([b"", *texts, b""]).lower()
        data = np.frombuffer(self.data, np.uint8)
        kinds = _KINDS[data]
        gap = kinds > 0
        edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.piece = np.cumsum(kinds == _CUT)[self.starts]
        self.text = np.searchsorted(np.cumsum([1, *(len(t) + 1 for t in texts)]), self.starts, side="right") - 1
        names = [x.encode() for x in sorted(set(langs))]
        sizes = np.cumsum([0, *map(len, names)])
        seeds = span_hashes(np.frombuffer(b"".join(names) + b"\0", np.uint8), sizes[:-1], sizes[1:])
        seed = dict(zip(names, seeds))
        by_text = np.array([seed[x.encode()] for x in langs], np.uint64)
        self.hashes = mix(span_hashes(data, self.starts, self.ends) ^ by_text[self.text])

    def sequences(self, longest: int, known: Broadcast | None, checked: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Length, places and hashes of all sequences within a piece, shortest first.

        Those of up to ``checked`` words are left out if ``known`` rules them out, and so are all longer ones
        that hold them.
        """
        at, hashes = np.arange(len(self.hashes)), self.hashes
        for size in range(1, longest + 1):
            if size > 1:
                both = np.flatnonzero(np.diff(at) == 1)
                if size == 2:
                    both = both[self.piece[at[both]] == self.piece[at[both] + 1]]
                at, hashes = at[both], mix(hashes[both] * _STEP + self.hashes[at[both] + size - 1])
            if known and size <= checked:
                may = _may_have(known, hashes)
                at, hashes = at[may], hashes[may]
            yield size, at, hashes


def _word_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[Words, list[str]]]:
    for batch in batches:
        texts, langs = texts_of(batch.column("text")), batch.column("lang").to_pylist()
        for start, some in chunks(texts, TEXT_BYTES):
            its = langs[start : start + len(some)]
            yield Words(some, its), its


def _partial_counts(batches: Iterable[pa.RecordBatch], first: int, last: int, known: Broadcast | None,
                    parts: int) -> Iterator[pa.RecordBatch]:
    """Counts of the task's sequences by the partition of their hash, and at last each partition's mass."""
    mass = np.zeros(parts, np.int64)
    held: list[np.ndarray] = []

    def rows() -> pa.RecordBatch:
        hashes, counts = np.unique(np.concatenate(held), return_counts=True)
        held.clear()
        part = (hashes % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        hashes, counts = hashes[order], counts[order].astype(np.int32)
        ends = np.cumsum(np.bincount(part, minlength=parts))
        mass[:] += np.bincount(part[order], weights=counts, minlength=parts).astype(np.int64)
        spans = [(k, s, e) for k, (s, e) in enumerate(zip([0, *ends], ends)) if e > s]
        return _count_rows([k for k, _, _ in spans], [None] * len(spans),
                           [hashes[s:e].tobytes() for _, s, e in spans], [counts[s:e].tobytes() for _, s, e in spans])

    for words, _ in _word_chunks(batches):
        held += [hashes for size, _, hashes in words.sequences(last, known, first - 1) if size >= first]
        if sum(map(len, held)) >= HELD:
            yield rows()
    if held:
        yield rows()
    some = np.flatnonzero(mass)
    yield _count_rows(some, mass[some], [None] * len(some), [None] * len(some))


def _count_rows(part: Sequence[int], mass: Sequence[int | None], hashes: list, counts: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(part, pa.int32()), pa.array([x is not None for x in hashes], pa.bool_()), pa.array(mass, pa.int64()),
         pa.array(hashes, pa.binary()), pa.array(counts, pa.binary())], ["part", "data", "mass", "hashes", "counts"])


def _survivors(batches: Iterable[pa.RecordBatch], threshold: int) -> Iterator[pa.RecordBatch]:
    """Hashes that may occur ``threshold`` times, from rows sorted so that a partition's masses come first."""
    part, mass, summary = None, 0, None

    def left() -> Iterator[pa.RecordBatch]:
        if summary:
            values, counts = summary.reduce()
            yield pa.RecordBatch.from_arrays([pa.array(values[counts + summary.lost >= threshold].view(np.int64))], ["hash"])

    for batch in batches:
        for row in batch.to_pylist():
            if row["part"] != part:
                yield from left()
                part, mass, summary = row["part"], 0, None
            if not row["data"]:
                mass += row["mass"]
                continue
            summary = summary or Summary(SPARE * (mass // threshold + 1))
            summary.add(np.frombuffer(row["hashes"], np.uint64), np.frombuffer(row["counts"], np.int32).astype(np.int64))
    yield from left()


def _phrases(batches: Iterable[pa.RecordBatch], last: int, known: Broadcast, parts: int) -> Iterator[pa.RecordBatch]:
    """Words and counts of all sequences that may be frequent, and the number of words of each language.

    A task adds up its counts before it gives them away, HELD_PHRASES different sequences at a time, as
    one row for each partition.
    """
    counted: Counter[int | str] = Counter()  # by hash, and by language for all of its words
    phrases: dict[int | str, tuple[str, bytes, int]] = {}

    def rows() -> pa.RecordBatch:
        part = np.array([(crc32(h.encode()) if isinstance(h, str) else h) % parts for h in phrases], np.int32)
        order = np.argsort(part, kind="stable")
        lang, phrase, sizes = zip(*phrases.values()) if phrases else ((),) * 3
        columns = (pa.array(lang, pa.string()), pa.array(phrase, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int32()),
                   pa.array([counted[h] for h in phrases], pa.int64()))
        some, sizes = np.unique(part, return_counts=True)
        offsets = pa.array(np.cumsum([0, *sizes]), pa.int32())
        counted.clear()
        phrases.clear()
        lists = (pa.ListArray.from_arrays(offsets, column.take(pa.array(order))) for column in columns)
        return pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), *lists], ["part", "lang", "phrase", "words", "count"])

    for words, langs in _word_chunks(batches):
        for lang, count in zip(langs, np.bincount(words.text, minlength=len(langs)).tolist()):
            if count:
                phrases[lang] = lang, b"", 0
                counted[lang] += count
        for size, at, hashes in words.sequences(last, known, last):
            hashes, where, counts = np.unique(hashes, return_index=True, return_counts=True)
            at = at[where]
            spans = zip(words.text[at].tolist(), words.starts[at].tolist(), words.ends[at + size - 1].tolist())
            for h, count, (text, start, end) in zip(hashes.tolist(), counts.tolist(), spans):
                if h not in phrases:
                    phrases[h] = langs[text], b" ".join(words.data[start:end].split()), size
                counted[h] += count
        if len(phrases) >= HELD_PHRASES:
            yield rows()
    yield rows()


def _added(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each sequence of a partition, with the sum of its counts."""
    held: list[pa.Table] = []
    keys = ["lang", "phrase", "words"]

    def summed() -> pa.Table:
        total = pa.concat_tables(held).group_by(keys).aggregate([("count", "sum")])
        return total.rename_columns([*keys, "count"])

    for batch in batches:
        held.append(pa.table({name: batch.column(name).flatten() for name in (*keys, "count")}))
        if len(held) > 1 and sum(map(len, held[1:])) > max(HELD, len(held[0])):
            held[:] = [summed()]
    if held:
        yield from summed().to_batches()
