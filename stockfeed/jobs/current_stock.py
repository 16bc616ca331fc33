"""Today's dealer feeds from searches that are repeated run after run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockfeed.jobs.run import LISTING_COLUMNS
from stockfeed.jobs.stock import page_versions, runs_in_order, stock_pages
from stockfeed.operators import json_sources as js
from stockfeed.operators.dealers import dealer_last_wins
from stockfeed.schemas import FEED_COLUMNS
from stockfeed.session import run_dir
from stockfeed.sinks.feed import image_manifest, write_dealer_feeds, write_image_manifest, write_quarantine
from stockfeed.sources.captures import read_dealer_rows, read_run_captures

VEHICLE = ["source", "market", "vehicle_id"]


def current_stock_feed_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One feed row for each vehicle in stock: the 30 feed columns, source, market and seen_at.

    A vehicle stays in stock until a complete run no longer shows it, so one on a page that was lost in the last
    runs keeps its place. Its row shows its record in the latest run that has it, fetched at ``seen_at``. If that record
    cannot be mapped or names no dealer, the vehicle goes to quarantine with the reasons, even if an older
    record was good. Feeds, manifest and quarantine are written under ``out_dir``.
    """
    out = out_dir or run_dir(spark, "current-stock")
    captures = read_run_captures(spark, data_dir)
    stock_listings(captures, stock_pages(captures), read_dealer_rows(spark, data_dir)).write.mode("overwrite").parquet(f"{out}/listings")
    listings = spark.read.parquet(f"{out}/listings")
    write_quarantine(listings.filter(F.size("reasons") > 0).select(*VEHICLE, "capture_id", "pos", "reasons"), f"{out}/quarantine")
    exported = listings.filter(F.size("reasons") == 0)
    write_image_manifest(exported, f"{out}/manifest")
    write_dealer_feeds(exported, f"{out}/feeds")
    return exported.select(*FEED_COLUMNS, "source", "market", "seen_at")


def stock_listings(captures: DataFrame, pages: DataFrame, dealer_rows: DataFrame) -> DataFrame:
    """The latest record of every vehicle in stock as a listing, with the reasons that keep it from the feeds.

    ``pages`` are those of :func:`stock_pages`; captures of other runs are left out.
    """
    in_stock = page_versions(pages).filter("valid_to is null").select(*VEHICLE)
    runs = runs_in_order(pages).select("source", "market", "run_id", "turn")
    place = pages.join(runs, ["source", "market", "run_id"]).select("capture_id", "market", "turn")
    lists = captures.withColumn("kind", F.lit("list"))

    def latest(records: DataFrame, source: str) -> DataFrame:
        found = records.withColumn("source", F.lit(source)).join(place, "capture_id").join(in_stock, VEHICLE, "left_semi")
        rest = [c for c in found.columns if c not in VEHICLE]
        order = F.struct("turn", "fetched_at", "capture_id", "pos")
        return found.groupBy(*VEHICLE).agg(F.max_by(F.struct(*rest), order).alias("r")).select(*VEHICLE, "r.*")

    audi = latest(js.audi_records(lists, kept=False), "audi")
    mercedes = latest(js.mercedes_records(lists, kept=False), "mercedes").withColumns(
        {column: F.lit(None).cast("string") for column in ("rego", "comments")})
    named = js.enrich_with_dealers(mercedes, js.mercedes_dealers(dealer_last_wins(dealer_rows)))
    nameless = mercedes.filter("pos_name is null")
    columns = ["market", "source", "capture_id", "pos", F.col("fetched_at").alias("seen_at"), "reasons"]
    rows = audi.select(*columns, *LISTING_COLUMNS).unionByName(named.select(*columns, *LISTING_COLUMNS)).unionByName(
        nameless.select(*columns, *[c for c in LISTING_COLUMNS if c in nameless.columns]), allowMissingColumns=True)
    no_dealer = F.col("dealer_name").isNull() & (F.size("reasons") == 0)
    return rows.withColumn("reasons", F.when(no_dealer, F.array(F.lit("no_dealer"))).otherwise(F.col("reasons")))


def image_store_sync(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which stored vehicle images to download, replace or delete after the latest run of every search.

    Columns: source, market, file_name, action and image_url (of the stored image for 'delete'). Stored are the images
    that the vehicles in stock had before that run. Images of vehicles that are only missing because pages
    were lost stay, and files whose image is the same give no row. The plan is written under ``out_dir``.
    """
    captures, dealers = read_run_captures(spark, data_dir), read_dealer_rows(spark, data_dir)
    run = ["source", "market", "run_id"]
    pages = stock_pages(captures)
    last = runs_in_order(pages).groupBy("source", "market").agg(F.max_by("run_id", "turn").alias("run_id"))
    file = ["source", "market", "file_name"]

    def images(some: DataFrame, url: str) -> DataFrame:
        exported = stock_listings(captures, some, dealers).filter(F.size("reasons") == 0)
        return image_manifest(exported, "market").select(*file, F.col("image_url").alias(url), F.lit(True).alias(f"has_{url}"))

    both = images(pages, "needed").join(images(pages.join(last, run, "left_anti"), "stored"), file, "full")
    action = (
        F.when(F.col("has_stored").isNull(), "download")
        .when(F.col("has_needed").isNull(), "delete")
        .when(~F.col("needed").eqNullSafe(F.col("stored")), "replace")
    )
    plan = both.select(*file, action.alias("action"), F.when(F.col("has_needed"), F.col("needed")).otherwise(F.col("stored")).alias("image_url"))
    path = f"{out_dir or run_dir(spark, 'images')}/image_plan"
    plan.filter("action is not null").write.mode("overwrite").parquet(path)
    return spark.read.schema(plan.schema).parquet(path)
