"""Late-landing impact against a plain Python pass over feed rows and capture times."""

from __future__ import annotations

import os

import pytest

from stockfeed.jobs import queries as q
from stockfeed.jobs.run import CaptureRun

DAY = 86_400_000_000


def _micros(ts):
    return int(ts.timestamp()) * 1_000_000 + ts.microsecond


def _bucket(lag):
    days = lag // DAY
    if days < 1:
        return "under 1 day"
    if days < 3:
        return f"{days} to {days + 1} days"
    return "3 days or more"


def _brute_force(run):
    json_lag = {r["capture_id"]: _micros(r["landed_at"]) - _micros(r["fetched_at"])
                for r in run.json.select("capture_id", "fetched_at", "landed_at").collect()}
    html_lag = {r["capture_id"]: _micros(r["landed_at"]) - _micros(r["fetched_at"])
                for r in run.html.select("capture_id", "fetched_at", "landed_at").collect()}
    detail = {r["car_id"]: r["detail_capture_id"] for r in run.mercedes_first_details.collect()}
    out: dict = {}
    feed = run.feed_listings().select("source", "capture_id", "vehicle_id").collect()
    for r in feed:
        if r["source"] == "audi":
            lag = json_lag[r["capture_id"]]
        elif r["source"] == "mercedes":
            lag = max(json_lag[r["capture_id"]], json_lag[detail[r["vehicle_id"]]])
        else:
            lag = html_lag[r["capture_id"]]
        key = (r["source"], _bucket(lag))
        n, top = out.get(key, (0, lag))
        out[key] = (n + 1, max(top, lag))
    return {k: (n, round(top / 3_600_000_000, 1)) for k, (n, top) in out.items()}, len(feed)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_late_landing_matches_a_plain_pass(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    got = {(r["source"], r["delay"]): (r["feed_rows"], r["max_delay_hours"])
           for r in q.late_landing_impact(spark, path).collect()}
    want, feed_rows = _brute_force(CaptureRun(spark, path))
    assert got == want
    assert sum(n for n, _ in got.values()) == feed_rows
