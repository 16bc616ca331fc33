"""What the next run has to fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockfeed.jobs.queries import mercedes_detail_requests
from stockfeed.jobs.run import CaptureRun
from stockfeed.operators import links as lk
from stockfeed.session import run_dir


def refetch_plan(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """source, url, kind, reasons, seed_ids of every URL to fetch, for the first time or again.

    Reasons: 'failed' (no capture of the URL can be read), 'link' (found on a list page), 'product'
    (details of a listed vehicle), 'seed' (a crawl start without a capture). The plan is written to
    ``out_dir``/plan and read back.
    """
    r = CaptureRun(spark, data_dir)
    no_seeds = F.array().cast("array<string>")

    def wanted(rows: DataFrame, reason: str, kind, seeds) -> DataFrame:
        return rows.select("source", "url", kind.alias("kind"), F.lit(reason).alias("reason"), seeds.alias("seeds"))

    seeds = r.seed_plan.select("source", F.col("seed_url").alias("url")).join(r.html.select("url").distinct(), "url", "left_anti")
    products = mercedes_detail_requests(spark, data_dir).filter("not captured").withColumn("source", F.lit("mercedes"))
    parts = [
        wanted(_failed(r), "failed", F.col("kind"), F.col("seeds")),
        wanted(lk.frontier_step(r.kept_lists, r.html, r.domains), "link", F.col("kind"), F.col("seed_ids")),
        wanted(products, "product", F.lit("detail"), no_seeds),
        wanted(seeds, "seed", F.lit("list"), F.array("url")),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    plan = rows.groupBy("source", "url").agg(
        F.max("kind").alias("kind"),  # 'list' comes after 'detail'
        F.array_sort(F.collect_set("reason")).alias("reasons"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("seeds")))).alias("seed_ids"),
    )
    out = f"{out_dir or run_dir(spark, 'refetch')}/plan"
    plan.write.mode("overwrite").parquet(out)
    return spark.read.schema(plan.schema).parquet(out)


def _failed(r: CaptureRun) -> DataFrame:
    """URLs without a single readable capture, with their kind and seeds."""
    capture = ["table", "source", "url", "capture_id"]
    tables = [
        df.select(F.lit(name).alias("table"), "source", "url", "capture_id", "kind", "seed_id")
        for name, df in (("json_captures", r.json), ("html_captures", r.html))
    ]
    bad = r.capture_validation().select(*capture, F.lit(True).alias("bad")).distinct()
    return (
        tables[0].unionByName(tables[1])
        .join(bad, capture, "left")
        .groupBy("source", "url")
        .agg(F.count_if(F.col("bad").isNull()).alias("good"), F.max("kind").alias("kind"),
             F.array_sort(F.collect_set("seed_id")).alias("seeds"))
        .filter("good = 0")
    )
