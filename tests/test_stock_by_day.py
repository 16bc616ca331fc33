"""Stock per dealer and UTC day against a plain Python pass, in two session time zones."""

from __future__ import annotations

import os
from datetime import timezone

import pytest
from pyspark.sql import functions as F

from stockfeed.jobs import queries as q
from stockfeed.jobs.run import HTML_SOURCES, CaptureRun


def _records(run):
    ok = F.size("reasons") == 0
    cols = ["vehicle_id", "dealer_name", "fetched_at"]
    frames = [
        run.audi_parsed.filter(ok).select(F.lit("audi").alias("source"), *cols),
        run.mercedes_parsed.filter(ok).select(F.lit("mercedes").alias("source"), "vehicle_id",
                                              F.col("pos_name").alias("dealer_name"), "fetched_at"),
    ] + [run.detail_map(s, run.distinct).select("source", *cols) for s in HTML_SOURCES]
    out = []
    for f in frames:
        out += f.collect()
    return out


def _brute_force(records):
    groups: dict = {}
    for r in records:
        if r["dealer_name"] is None:
            continue
        day = r["fetched_at"].astimezone(timezone.utc).date()
        key = (r["source"], r["dealer_name"], day)
        ids, n = groups.get(key, (set(), 0))
        if r["vehicle_id"] is not None:
            ids.add(r["vehicle_id"])
        groups[key] = (ids, n + 1)
    return {k: (len(ids), n) for k, (ids, n) in groups.items()}


def _got(spark, path):
    return {
        (r["source"], r["dealer_name"], r["day"]): (r["vehicles"], r["records"])
        for r in q.dealer_stock_by_day(spark, path).collect()
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stock_by_day_matches_a_plain_pass(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        # collected timestamps are naive local times of this process; astimezone reads them so
        want = _brute_force(_records(CaptureRun(spark, path)))
        got_utc = _got(spark, path)
        # the same days when the session runs in a zone far from UTC
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        got_far = _got(spark, path)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got_utc == want
    assert got_far == want
    assert len(want) > 0
