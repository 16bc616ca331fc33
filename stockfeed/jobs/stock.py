"""The stock of repeated searches over time, and prices compared across the stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockfeed.functions import fields as fx
from stockfeed.jobs.coverage import page_number
from stockfeed.jobs.run import CaptureRun, json_validation_reason
from stockfeed.session import cut_lineage, run_dir
from stockfeed.sources.captures import read_run_captures

#: Vehicles on a full list page.
PAGE_SIZE = 100

_PAGE = (
    "struct<vehicleBasic: array<struct<decodedCarId: string, typedPrices: array<struct<amount: string>>, "
    "dealer: struct<name: string>>>, products: array<struct<code: string, price: struct<value: string>, "
    "pointOfServices: array<struct<displayName: string>>>>>"
)


def stock_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """source, market, vehicle_id, version, price, dealer_name, valid_from, valid_to, ended_by, runs.

    One row per stretch of runs in which a vehicle kept its price and dealer. It ends by 'change', or
    by 'absence' when a complete run no longer shows the vehicle; a run with missing, unreadable or
    only full pages proves no absence. The table is written to ``out_dir``/history and read back.
    """
    history = vehicle_versions(read_run_captures(spark, data_dir))
    out = f"{out_dir or run_dir(spark, 'stock')}/history"
    history.write.mode("overwrite").parquet(out)
    return spark.read.schema(history.schema).parquet(out)


def stock_pages(captures: DataFrame) -> DataFrame:
    """List captures of repeated runs with their page number and vehicles, parsed once and written."""
    return cut_lineage(_pages(captures), "stock-pages")


def vehicle_versions(captures: DataFrame) -> DataFrame:
    """The rows of :func:`stock_history` for list captures of repeated runs."""
    return page_versions(stock_pages(captures))


def page_versions(pages: DataFrame) -> DataFrame:
    """The same for pages of :func:`stock_pages`."""
    market, run = ["source", "market"], ["source", "market", "run_id"]
    vehicle = [*market, "vehicle_id"]
    shown = (
        pages.select(*run, "fetched_at", "capture_id", F.posexplode("vehicles").alias("pos", "v"))
        .filter("v.vehicle_id is not null")
        .groupBy(*run, F.col("v.vehicle_id").alias("vehicle_id"))
        .agg(F.max_by("v", F.struct("fetched_at", "capture_id", "pos")).alias("v"))
        .join(runs_in_order(pages), run)
        .select(*vehicle, "turn", "start", "absence", F.struct("v.price", "v.dealer_name").alias("offer"))
    )
    in_order = Window.partitionBy(*vehicle).orderBy("turn")
    following = F.lead(F.struct("turn", "start", "offer")).over(in_order)
    absent = F.col("absence").isNotNull() & (F.col("next").isNull() | (F.col("absence.turn") < F.col("next.turn")))
    changed = F.col("next").isNotNull() & ~F.col("next.offer").eqNullSafe(F.col("offer"))
    end = F.when(absent, F.struct(F.col("absence.start").alias("at"), F.lit("absence").alias("by"))).when(
        changed, F.struct(F.col("next.start").alias("at"), F.lit("change").alias("by"))
    )
    ended_before = F.count("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        shown.withColumn("next", following)
        .withColumn("end", end)
        .withColumn("version", ended_before + 1)
        .groupBy(*vehicle, "version")
        .agg(F.max("offer").alias("offer"), F.min("start").alias("valid_from"), F.max("end").alias("end"), F.count("*").alias("runs"))
        .select(*vehicle, "version", "offer.price", "offer.dealer_name", "valid_from",
                F.col("end.at").alias("valid_to"), F.col("end.by").alias("ended_by"), "runs")
    )


def _pages(captures: DataFrame) -> DataFrame:
    """Each capture with its page number and vehicles; these are NULL when it cannot be read."""
    readable = json_validation_reason(F.col("source"), F.lit("list"), F.col("body")).isNull()

    def offer(vehicle_id, price, dealer):
        return F.struct(vehicle_id.alias("vehicle_id"), fx.typed_price(price).alias("price"), dealer.alias("dealer_name"))

    audi = F.transform("page.vehicleBasic", lambda v: offer(
        v["decodedCarId"], F.get(v["typedPrices"], F.lit(0))["amount"], v["dealer"]["name"]))
    mercedes = F.transform("page.products", lambda v: offer(
        v["code"], v["price"]["value"], F.get(v["pointOfServices"], F.lit(0))["displayName"]))
    return captures.withColumn("page", F.when(readable, F.from_json("body", _PAGE))).select(
        "source", "market", "run_id", "capture_id", "fetched_at",
        page_number(F.col("source"), F.col("url")).alias("number"),
        F.when(F.col("source") == "audi", audi).otherwise(mercedes).alias("vehicles"),
    )


def runs_in_order(pages: DataFrame) -> DataFrame:
    """The runs of each source and market, numbered by their start (``turn``), each with the next complete run (``absence``)."""
    market = ["source", "market"]
    runs = (
        pages.groupBy(*market, "run_id", "number")
        .agg(F.min("fetched_at").alias("start"), F.max(F.array_size("vehicles")).alias("n"))
        .groupBy(*market, "run_id")
        .agg(
            F.min("start").alias("start"),
            # every page up to the highest is there and readable, and the highest is not full
            ((F.count(F.when(F.col("n").isNotNull(), F.col("number"))) == F.max("number") + 1)
             & (F.max_by("n", "number") < PAGE_SIZE)).alias("complete"),
        )
        .withColumn("turn", F.row_number().over(Window.partitionBy(*market).orderBy("start", "run_id")))
    )
    later = Window.partitionBy(*market).orderBy(F.desc("turn")).rowsBetween(Window.unboundedPreceding, -1)
    complete = F.when(F.col("complete"), F.struct("turn", "start"))
    return runs.withColumn("absence", F.last(complete, ignorenulls=True).over(later))


def price_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """source, vehicle_id, dealer_name, make, model, year, price, peers, median_price, gap_pct.

    Every feed row next to the median price of the rows with the same make, model and year. Prices of
    0 stand for none. Equal prices are counted first, so a model that fills a third of the feeds
    reaches the median as one row per distinct price.
    """
    price = fx.typed_price(F.col("price"))
    rows = cut_lineage(CaptureRun(spark, data_dir).write_kept().feed_listings().select(
        "source", "vehicle_id", "dealer_name", _trimmed("Make").alias("make"), _trimmed("model").alias("model"),
        fx.typed_year(F.col("year")).alias("year"), F.when(price > 0, price).alias("price"),
    ), "prices")
    return with_median_price(rows)


def with_median_price(rows: DataFrame) -> DataFrame:
    """``rows`` with peers, median_price and gap_pct within their make, model and year."""
    kind = ["make", "model", "year"]
    medians = (
        rows.dropna(subset=[*kind, "price"])
        .groupBy(*kind, "price").agg(F.count("*").alias("n"))
        .groupBy(*kind).agg(F.sum("n").alias("peers"), F.percentile("price", F.lit(0.5), F.col("n")).alias("median_price"))
    )
    gap = 100 * (F.col("price").cast("double") - F.col("median_price")) / F.col("median_price")
    return rows.join(medians, kind, "left").select(
        "source", "vehicle_id", "dealer_name", *kind, "price",
        F.coalesce("peers", F.lit(0)).alias("peers"), "median_price", gap.alias("gap_pct"),
    )


def _trimmed(column: str):
    text = F.regexp_replace(column, r"^\s+|\s+$", "")
    return F.when(text != "", text)
