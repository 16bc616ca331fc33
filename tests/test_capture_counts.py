"""Counts of captured pages against the raw tables."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from stockfeed.jobs.queries import feed_reconciliation


def test_every_kept_detail_page_is_counted(spark, data_root):
    data = f"{data_root}/sf0.001"
    first = {}
    for r in spark.read.parquet(f"{data}/html_captures.parquet").select("url", "fetched_at", "capture_id", "source", "kind").collect():
        first[r.url] = min(first.get(r.url, (r.fetched_at, r.capture_id, r.source, r.kind)), (r.fetched_at, r.capture_id, r.source, r.kind))
    details = defaultdict(int)
    for *_, source, kind in first.values():
        details[source] += kind == "detail"
    found = {r.source: r for r in feed_reconciliation(spark, data).collect()}
    assert {s: found[s].records + found[s].unlinked for s in details} == details
    assert all(r.balanced == (r.records == r.fed + r.quarantined + r.unmatched) for r in found.values())
