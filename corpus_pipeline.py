"""A training corpus from raw documents, stage by stage.

Low-quality documents go, then exact copies, then near copies. What is left is mixed to the
sources' target weights and encoded. ``TOKENIZER_DIR`` names the folder of the piece model.

Ids may be missing or repeated, so the stages that leave rows out number them and go by the number.
The columns that they add for this get names that the documents don't have, so no column of the
documents can clash with them, whatever its name.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockfeed.llm.exact_dedup import exact_duplicates
from stockfeed.llm.mixing import mixed_documents
from stockfeed.llm.near_dedup import near_duplicates
from stockfeed.llm.pieces import encode_documents
from stockfeed.llm.quality import score_quality
from stockfeed.llm.queries import read
from stockfeed.session import broadcast_if_small, cut_lineage, run_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are more likely of low quality than not."""
    rows, row = _numbered(docs)
    scored = score_quality(rows, read(spark, sf_dir, "labels"), F.lit(True), row_col=row)
    return _only(rows, row, scored.filter("score >= 0.5"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with the same text: the one with the largest id."""
    rows, row = _numbered(docs)
    groups = exact_duplicates(rows, id_col=row).join(rows.select(row, "doc_id"), row).groupBy("keep_id")
    return _only(rows, row, groups.agg(F.max(F.struct("doc_id", row)).alias("last")).select(f"last.{row}"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that similar texts connect: the one with the smallest id."""
    rows, row = _numbered(docs)
    groups = near_duplicates(rows, id_col=row).join(rows.select(row, "doc_id"), row).groupBy("component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", row))
    return _only(rows, row, groups.agg(first.alias("first")).select(f"first.{row}"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take the sources in proportion to their weights, some documents twice and others in part."""
    return mixed_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every text."""
    encoded = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"))


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("mix", mix),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to the shared folder and read again."""
    docs = read(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """Documents read from Parquet files with a number of its own for each row, and the name of that column.

    It is made of the row's file and place in it, so every read finds the same one and no text is copied.
    """
    row, path, file = (_unused(docs, name) for name in ("row_number", "file_path", "file_number"))
    source = docs.metadataColumn("_metadata")
    files = docs.select(source["file_path"].alias(path)).distinct()
    files = cut_lineage(files.withColumn(file, F.row_number().over(Window.orderBy(path)).cast("long")), "files")
    placed = docs.select("*", source["file_path"].alias(path), source["row_index"].alias(row))
    number = F.shiftleft(F.col(file), 40) + F.col(row)
    return placed.join(broadcast_if_small(files), path).withColumn(row, number).drop(path, file), row


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it in any case."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def _only(rows: DataFrame, row: str, kept: DataFrame) -> DataFrame:
    """The rows whose number is among those kept, without the number."""
    return rows.join(kept.select(row), row, "left_semi").drop(row)
