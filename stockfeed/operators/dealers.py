"""Dealer file rows: last-row-wins dedupe, the common dimension, and seed attachment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockfeed.session import broadcast_if_small

AUTOSPORTS_BASE = "https://www.autosports-group.example/used-cars?location="
BMW_START = "https://www.bmw-harbour.example/preowned/listing/demo"

DEALER_COLUMNS = [
    "fb_page_id", "make", "mileage_unit", "body_style", "drivetrain", "availability",
    "latitude", "longitude", "address",
]


def dealer_last_wins(dealer_rows: DataFrame) -> DataFrame:
    """One row per (dealer_file, dealer_name): the row latest in its file, unchanged.

    The dealer files are small and fixed; the grouping is a map-side partial aggregate.
    """
    cols = [c for c in dealer_rows.columns if c not in ("dealer_file", "dealer_name")]
    return (
        dealer_rows.filter(F.col("dealer_name").isNotNull())
        .groupBy("dealer_file", "dealer_name")
        .agg(F.max_by(F.struct(*cols), F.col("line_no")).alias("r"))
        .select("dealer_file", "dealer_name", "r.*")
    )


def seed_url(dealer_file, dealer_name, url, autosports_base: str = AUTOSPORTS_BASE):
    """Crawl start URL of a dealer row: its url, or the location URL built from its name."""
    return (
        F.when(dealer_file.isin("jaguar", "landrover"), url)
        .when(dealer_file == "autosports", F.concat(F.lit(autosports_base), dealer_name))
        .otherwise(F.lit(None).cast("string"))
    )


def dealer_dimension(dealer_rows: DataFrame, autosports_base: str = AUTOSPORTS_BASE) -> DataFrame:
    """All dealer files in one dimension with common column names, last row winning per name."""
    last = dealer_last_wins(dealer_rows)
    return last.select(
        "dealer_file",
        "dealer_name",
        seed_url(F.col("dealer_file"), F.col("dealer_name"), F.col("url"), autosports_base).alias("seed_url"),
        *DEALER_COLUMNS,
        "line_no",
    )


def seed_request_plan(dealer_rows: DataFrame, autosports_base: str = AUTOSPORTS_BASE,
                      bmw_start: str = BMW_START) -> DataFrame:
    """Start requests of the HTML crawls: one per dealer row with a seed URL, plus the bmw page.

    When two dimension rows of a source share a seed URL, the one later in its file wins.
    """
    dim = dealer_dimension(dealer_rows, autosports_base).filter(
        F.col("dealer_file").isin("jaguar", "landrover", "autosports") & F.col("seed_url").isNotNull()
    )
    seeds = dim.groupBy(F.col("dealer_file").alias("source"), "seed_url").agg(
        F.max_by(F.struct("dealer_name", *DEALER_COLUMNS), F.col("line_no")).alias("r")
    ).select("source", "seed_url", "r.*")
    spark = dealer_rows.sparkSession
    bmw = spark.createDataFrame(
        [("bmw", bmw_start)], "source string, seed_url string"
    ).select("source", "seed_url", *[F.lit(None).cast("string").alias(c) for c in ["dealer_name", *DEALER_COLUMNS]])
    return seeds.unionByName(bmw)


def attach_seed_dealers(pages: DataFrame, plan: DataFrame) -> DataFrame:
    """Join pages to the seed row with the same source and seed_url = seed_id (left join).

    The plan has one row per dealer file row (fixed size), so it is broadcast after a size
    check; pages keep their partitioning. ``matched`` tells whether a seed row was found.
    """
    p = plan.select(
        F.col("source").alias("_s_source"),
        F.col("seed_url").alias("_s_url"),
        *[F.col(c).alias(f"_s_{c}") for c in ["dealer_name", *DEALER_COLUMNS]],
    )
    j = pages.join(
        broadcast_if_small(p),
        (F.col("source") == F.col("_s_source")) & (F.col("seed_id") == F.col("_s_url")),
        "left",
    )
    out = j.withColumn("matched", F.col("_s_source").isNotNull())
    for c in ["dealer_name", *DEALER_COLUMNS]:
        out = out.withColumnRenamed(f"_s_{c}", f"seed_{c}")
    return out.drop("_s_source", "_s_url")


def dealer_match_report(enriched: DataFrame, dealers_last: DataFrame) -> DataFrame:
    """Mercedes display names missing from the dealer file, with a likely intended name.

    A suggestion is a file name equal after trimming, collapsing white space and lower-casing
    both sides; the smallest by code point when several qualify.
    """
    def norm(c):
        return F.lower(F.regexp_replace(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " "))

    misses = enriched.filter(~F.col("matched")).groupBy(F.col("dealer_name").alias("pos_name")).agg(
        F.count("*").alias("listings")
    )
    names = dealers_last.filter(F.col("dealer_file") == "mercedes").select(
        F.col("dealer_name").alias("suggestion"), norm(F.col("dealer_name")).alias("_k")
    )
    best = names.groupBy("_k").agg(F.min("suggestion").alias("suggestion"))
    return misses.join(
        broadcast_if_small(best), norm(F.col("pos_name")) == F.col("_k"), "left"
    ).select("pos_name", "suggestion", "listings")
