"""Compare a run's feed rows with the per-dealer CSV files a previous run wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockfeed.schemas import FEED_COLUMNS
from stockfeed.sinks.feed import read_dealer_feeds

KEY = ["dealer_name", "vehicle_id", "url"]


def _keyed(rows: DataFrame) -> DataFrame:
    """One digest per listing key; repeated keys are counted, not merged away."""
    h = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in FEED_COLUMNS])
    return rows.groupBy(*KEY).agg(
        F.count("*").alias("n"), F.sum(h.cast("decimal(38,0)")).alias("h"), F.max("price").alias("price")
    )


def feed_diff(spark: SparkSession, previous_feeds_dir: str, current: DataFrame) -> DataFrame:
    """Per listing key (dealer, vehicle id, url): 'new', 'removed' or 'changed'.

    ``current`` holds this run's feed rows (30 feed columns); the previous run is read back
    from its CSV files, text as written (empty cells as NULL on both sides).
    """
    blank_to_null = [F.when(F.col(c) != "", F.col(c)).alias(c) for c in FEED_COLUMNS]
    prev = _keyed(read_dealer_feeds(spark, previous_feeds_dir).select(*FEED_COLUMNS))
    now = _keyed(current.select(*blank_to_null))
    p = prev.select(*[F.col(k).alias(f"p_{k}") for k in KEY], F.col("n").alias("pn"), F.col("h").alias("ph"),
                    F.col("price").alias("old_price"))
    cond = [F.col(k).eqNullSafe(F.col(f"p_{k}")) for k in KEY]
    j = now.join(p, cond, "full").select(
        *[F.coalesce(F.col(k), F.col(f"p_{k}")).alias(k) for k in KEY], "n", "h", "pn", "ph", "price", "old_price"
    )
    change = (
        F.when(F.col("pn").isNull(), F.lit("new"))
        .when(F.col("n").isNull(), F.lit("removed"))
        .when((F.col("n") != F.col("pn")) | (F.col("h") != F.col("ph")), F.lit("changed"))
    )
    return j.select(*KEY, change.alias("change"), F.col("old_price"), F.col("price").alias("new_price")).filter(
        F.col("change").isNotNull()
    )
