"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockfeed.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is its smallest node.

    Alternates two steps: every node hands its larger neighbours, then its smaller ones, to the
    smallest node that it knows. Links shrink to stars within a number of rounds that grows with
    the logarithm of the graph. Each round is joins and minima over links, so no component
    meets in one task, and it is written to the shared folder before the next. The minima are
    written too: Spark can then split the links of a node with very many neighbours.
    """
    stars = cut_lineage(
        links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .filter("high <> low")
        .distinct(),
        "links",
    )
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        seen = state
        stars = cut_lineage(_to_smaller(_to_larger(stars)), "links")


def _to_larger(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    nearest = cut_lineage(both.groupBy("high").agg(F.min("low").alias("nearest")), "nearest")
    return (
        both.join(nearest, "high")
        .filter("low > high")
        .select(F.col("low").alias("high"), F.least("high", "nearest").alias("low"))
        .distinct()
    )


def _to_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    nearest = cut_lineage(links.groupBy("high").agg(F.min("low").alias("nearest")), "nearest")
    moved = links.join(nearest, "high").filter("low <> nearest")
    return (
        moved.select(F.col("low").alias("high"), F.col("nearest").alias("low"))
        .unionByName(nearest.withColumnRenamed("nearest", "low"))
        .distinct()
    )
