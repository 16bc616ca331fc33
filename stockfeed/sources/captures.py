"""Captured responses and pages as tables, and the one-capture-per-URL rule of the crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockfeed.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (a Parquet file or folder) under ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_json_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "json_captures")


def read_html_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "html_captures")


def read_run_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pages of searches that are repeated run after run."""
    return read_table(spark, data_dir, "run_captures")


def read_dealer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dealer_rows")


def read_allowed_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "allowed_domains")


def _slim(captures: DataFrame, table: str) -> DataFrame:
    return captures.select(
        F.lit(table).alias("table"), "url", "source", "kind", "seed_id", "capture_id", "fetched_at"
    )


def capture_dedupe(json_captures: DataFrame | None, html_captures: DataFrame | None) -> DataFrame:
    """One capture per (table, url): the earliest fetch, ties to the lowest capture id.

    The crawl never revisits a URL, so a refetched URL keeps its first fetch; rows delivered
    twice carry the same capture id and count once. Only slim key columns are shuffled
    (grouped by url); bodies and markup never move.
    """
    parts = []
    if json_captures is not None:
        parts.append(_slim(json_captures, "json_captures"))
    if html_captures is not None:
        parts.append(_slim(html_captures, "html_captures"))
    slim = parts[0]
    for p in parts[1:]:
        slim = slim.unionByName(p)
    first = F.min(F.struct("fetched_at", "capture_id", "source", "kind", "seed_id")).alias("w")
    return slim.groupBy("table", "url").agg(
        first, F.count_distinct("capture_id").alias("captures")
    ).select(
        "table",
        "url",
        F.col("w.source").alias("source"),
        F.col("w.kind").alias("kind"),
        F.col("w.seed_id").alias("seed_id"),
        F.col("w.capture_id").alias("capture_id"),
        F.col("w.fetched_at").alias("fetched_at"),
        "captures",
    )


def kept_captures(captures: DataFrame, table: str) -> DataFrame:
    """Capture ids of ``captures`` kept by :func:`capture_dedupe`, as a one-column frame."""
    slim = _slim(captures, table)
    w = slim.groupBy("url").agg(F.min(F.struct("fetched_at", "capture_id")).alias("w"))
    return w.select(F.col("w.capture_id").alias("capture_id"))
