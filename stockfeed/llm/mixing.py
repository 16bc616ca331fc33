"""Mix the sources of a corpus to target weights, in fixed-length blocks of words.

The texts of a source stand in one row, cut into blocks of equal length. The mix is a row of
slots, a fixed number to each output shard, and every slot takes one block. How many slots of a
shard go to each source is a multinomial draw, made for all shards together on the condition that each
source gets its target: a pseudorandom permutation deals all slots to places in the shards. Another one
for each source and pass decides which block a slot takes, and blocks are joined by their index.

Everything is built from DataFrame functions, and nothing needs all rows of a source in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockfeed.session import cut_lineage

#: A word: a run of characters other than space and the five ASCII control spaces.
WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
ROUNDS = 16
_SLOTS_A_ROW = 1 << 16


def permuted(index: Column, size: Column, *key: Column | int) -> Column:
    """Where a pseudorandom permutation of 0 to size - 1 takes ``index``; ``key`` selects the permutation.

    Each round pairs every number with another one and swaps the two, or not, by a bit of a hash.
    """
    parts = [k if isinstance(k, Column) else F.lit(k) for k in key]

    def swap(x: Column, turn: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(*parts, turn), size) - x, size)
        return F.when(F.xxhash64(*parts, turn, F.greatest(x, other)) % 2 == 0, other).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index.cast("long"), swap)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add to one row per source (source, source_size): its rank from 0, and its target.

    Sources in order of code points, null last, have the ``weights`` in turn, and share ``share``
    times all words. No target is above ``most`` times its source; the rest is shared by weight.
    That gives each source the smaller of its limit and a common level times its weight.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "rank")
    rest = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), F.col("rank") % len(weights) + 1).cast("double")
    before = F.sum("limit").over(by_limit) - F.col("limit")
    level = (F.sum("source_size").over(everything) * share - before) / F.sum("weight").over(rest)
    return (
        sizes.withColumn("rank", F.row_number().over(ordered) - 1)
        .withColumns({"weight": weight, "limit": F.col("source_size") * F.lit(float(most))})
        .withColumn("level", level)
        .withColumn("target", F.least("limit", F.max("level").over(everything) * F.col("weight")))
        .drop("weight", "limit", "level")
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 64,
    shard_slots: int = 1024,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """The documents with their place in the mix, and the pieces that the mix consists of.

    Documents: id, source, size (words; 0 for null and empty texts), source_size, target, rank and
    start, the place of the first word in the row of the source. Pieces: rank and start of the
    document, turn (the pass over the source, from 0), first and last (words of the document, from
    0), shard and slot. A document is in each pass at most once, so never more than ``most`` times
    rounded up. A source's pieces hold its target, rounded down. Rows that repeat an id are separate
    documents, a null source is one of its own, and without words there are no pieces.
    """
    sized = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    sized = cut_lineage(sized, "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("many"))
    sources = cut_lineage(source_targets(totals, weights, share, most), "sources")
    placed = cut_lineage(_placed(sized, sources), "placed")
    return placed, _pieces(placed, sources, block_words, shard_slots, seed)


def _placed(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Documents with their place in the row of their source.

    A source is dealt into about as many parts as a part has documents. Places are counted within
    parts, and the parts are then set one after another.
    """
    parts = F.ceil(F.sqrt(F.col("many")))
    dealt = (
        sized.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .drop("of")
        .withColumn("part", F.pmod(F.xxhash64("id", "size"), parts))
    )
    part = ["rank", "part"]
    sums = dealt.groupBy(*part).agg(F.sum("size").alias("words"))
    ahead = F.sum("words").over(Window.partitionBy("rank").orderBy("part")) - F.col("words")
    within = F.sum("size").over(Window.partitionBy(*part).orderBy("id", "size").rowsBetween(Window.unboundedPreceding, 0))
    return (
        dealt.withColumn("within", within - F.col("size"))
        .join(sums.select(*part, ahead.alias("ahead")), part)
        .select("id", "source", "size", "source_size", "target", "rank", (F.col("ahead") + F.col("within")).alias("start"))
    )


def _pieces(placed: DataFrame, sources: DataFrame, block_words: int, shard_slots: int, seed: int) -> DataFrame:
    words, block = F.lit(block_words).cast("long"), F.col("source_size")
    whole = F.floor(block / words)
    blocks, take = F.ceil(block / words), F.floor("target")
    turns = F.floor(take / block)
    slots = turns * blocks + F.ceil((take - turns * block) / words)
    drawn = (
        sources.filter("source_size > 0")
        .select("rank", "source_size", whole.alias("whole"), blocks.alias("blocks"), take.alias("take"), slots.alias("slots"))
        .withColumn("before", F.sum("slots").over(Window.orderBy("rank")) - F.col("slots"))
        .withColumn("all_slots", F.sum("slots").over(Window.partitionBy()))
        .filter("slots > 0")
    )
    # a row here stands for very many slots, so the number of tasks follows the slots
    tasks = 1 + (drawn.agg(F.max("all_slots")).first()[0] or 0) // _SLOTS_A_ROW
    drawn = (
        drawn.withColumn("from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(_SLOTS_A_ROW).cast("long"))))
        .repartition(tasks, "rank", "from")
        .withColumn("k", F.explode(F.sequence("from", F.least(F.col("from") + _SLOTS_A_ROW, "slots") - 1)))
        .withColumns({"turn": F.floor(F.col("k") / F.col("blocks")), "i": F.col("k") % F.col("blocks")})
    )
    # the last block of a source may be short; it comes last in each pass
    chosen = F.when(F.col("i") < F.col("whole"), permuted(F.col("i"), F.col("whole"), seed, F.col("rank"), F.col("turn")))
    left = F.col("take") - F.col("turn") * F.col("source_size") - F.col("i") * words
    place = permuted(F.col("before") + F.col("k"), F.col("all_slots"), seed)
    drawn = drawn.select(
        "rank", "turn", F.coalesce(chosen, "i").alias("block"), F.least(left, words).alias("taken"), place.alias("place")
    )
    drawn = cut_lineage(drawn, "slots")  # the join goes by the size of all slots, not of the sources
    end = F.col("start") + F.col("size")
    cut = (
        placed.filter("size > 0")
        .select("rank", "start", end.alias("end"), F.explode(F.sequence(F.floor(F.col("start") / words), F.floor((end - 1) / words))).alias("block"))
    )
    begins = F.col("block") * words
    return (
        cut.hint("merge").join(drawn, ["rank", "block"])
        .select(
            "rank",
            "start",
            "turn",
            (F.greatest("start", begins) - F.col("start")).alias("first"),
            (F.least("end", begins + F.col("taken")) - F.col("start") - 1).alias("last"),
            F.floor(F.col("place") / shard_slots).alias("shard"),
            (F.col("place") % shard_slots).alias("slot"),
        )
        .filter("last >= first")
    )


def words_taken(placed: DataFrame, pieces: DataFrame) -> DataFrame:
    """The documents of a mix with ``taken``, the words that the mix takes of each, repeats counted."""
    taken = pieces.groupBy("rank", "start").agg(F.sum(F.col("last") - F.col("first") + 1).alias("taken"))
    return placed.join(taken, ["rank", "start"], "left").withColumn(
        "taken", F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long")
    )


def mixed_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options: object
) -> DataFrame:
    """``docs`` as the mix has them: one row per unbroken run of words that a pass takes of a document.

    A text that is taken whole stays as it is. Of others each row has words that follow one another in
    the document, with the white space after each, so no text joins words across a gap. Documents that
    the mix does not take are left out. All columns are kept, whatever their names, and rows that repeat
    an id are separate documents.
    """
    placed, pieces = mix_sources(docs, id_col, text_col, source_col, **options)
    spans = pieces.groupBy("rank", "start", "turn").agg(
        F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans"),
        F.sum(F.col("last") - F.col("first") + 1).alias("taken"),
    )
    begins = F.filter("spans", lambda s, i: (i == 0) | (F.get("spans", i - 1)["last"] + 1 < s["first"]))
    ends = F.filter("spans", lambda s, i: (i == F.size("spans") - 1) | (F.get("spans", i + 1)["first"] > s["last"] + 1))
    runs = F.zip_with(begins, ends, lambda a, b: F.struct(a["first"].alias("first"), b["last"].alias("last")))
    same = Window.partitionBy("id", "size")
    turns = (
        placed.filter("size > 0")
        .withColumn("nth", F.row_number().over(same.orderBy("start")))
        .join(spans, ["rank", "start"])
        .select(F.struct("id", "size", "nth").alias("key"), "taken", runs.alias("runs"))
    )
    rows = (
        docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"))
        .select("row", F.col("row")[id_col].alias("id"), F.col("row")[text_col].cast("string").alias("text"))
        .withColumn("size", F.regexp_count("text", F.lit(WORD)).cast("long"))
        .filter("size > 0")
        .withColumn("nth", F.row_number().over(same.orderBy(F.xxhash64("text"))))
        .select("row", "text", F.struct("id", "size", "nth").alias("own"))
    )
    tokens = F.regexp_extract_all("text", F.lit(f"({WORD}[\\x20\\x09-\\x0D]*)"), F.lit(1))

    def cut(words: Column) -> Column:
        return F.transform("runs", lambda r: F.array_join(F.slice(words, (r["first"] + 1).cast("int"), (r["last"] - r["first"] + 1).cast("int")), ""))

    # the outer array has one element, which splits the text once for all its runs
    parts = F.flatten(F.transform(F.array(tokens), cut))
    texts = F.when(F.col("taken") == F.col("own.size"), F.array("text")).otherwise(parts)
    taken = rows.join(turns, F.col("own").eqNullSafe(F.col("key"))).select("row", F.explode(texts).alias("text"))
    return taken.select(*((F.col("text") if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns))
