"""Session settings and the shared work folder of a run."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Lineage cuts and intermediate tables go there, never to a machine-local folder.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    sc_dir = spark.sparkContext.getCheckpointDir()
    path = conf or sc_dir
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for this session"
        )
    if not sc_dir:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared work folder for one step of one run."""
    return f"{checkpoint_dir(spark)}/stockfeed/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared work folder and read it back.

    The written table survives the loss of executors and ends the lineage. Unlike an RDD
    checkpoint of an uncached frame, the plan is computed a single time.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast ``df`` only after checking that its row count stays under ``max_rows``.

    Dimensions such as the dealer file are fixed in size; the check keeps the plan right
    if one ever grows, falling back to a shuffled join.
    """
    from pyspark.sql import functions as F

    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
