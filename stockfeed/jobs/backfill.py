"""Dealer feeds rebuilt from the capture archive, as daily runs would have left them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockfeed.jobs.run import SOURCES, CaptureRun
from stockfeed.schemas import FEED_COLUMNS
from stockfeed.session import broadcast_if_small, run_dir
from stockfeed.sinks.feed import write_dealer_feeds, write_image_manifest, write_quarantine


def feed_backfill_by_day(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The rows that the dealer feeds hold after one feed run for each day of the archive, with their ``run_day``.

    A run sees only the captures fetched on its UTC day and replaces the feeds of the dealers it has rows for.
    So a dealer's feed is that of the last day with any of its rows. All days are derived in one pass, with
    the day among the keys of every choice and join, instead of one job for each day; the listings of
    all days stay under ``out_dir``/listings by day. Written are also the feeds, the manifest of the
    returned rows and the quarantine of every day.
    """
    out = out_dir or run_dir(spark, "backfill")
    run = CaptureRun(spark, data_dir, by_day=True)
    run.materialize()
    run.all_listings().write.mode("overwrite").partitionBy("run_day").parquet(f"{out}/listings")
    listings = spark.read.parquet(f"{out}/listings")
    named = listings.filter(F.col("dealer_name").isNotNull())
    last = named.groupBy("dealer_name").agg(F.max("run_day").alias("run_day"))
    rows = named.join(broadcast_if_small(last), ["dealer_name", "run_day"], "left_semi")
    write_image_manifest(rows, f"{out}/manifest")
    write_dealer_feeds(rows, f"{out}/feeds")
    write_quarantine(run.quarantine_all(SOURCES, no_dealer=listings.filter(F.col("dealer_name").isNull())), f"{out}/quarantine")
    return rows.select(*FEED_COLUMNS, "source", "run_day")
