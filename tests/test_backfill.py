"""The daily backfill against one feed job for each day, over made-up captures of three days."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import functions as F

from stockfeed.jobs import queries as q
from stockfeed.jobs.backfill import feed_backfill_by_day
from stockfeed.jobs.run import CaptureRun
from stockfeed.schemas import FEED_COLUMNS
from stockfeed.sinks.feed import read_dealer_feeds
from tests import capture_fixtures as cf
from tests import yard_fixtures as yf


def _on_day(rows, day, keep):
    """The rows as fetched and landed some days later, with ids of their own."""
    shift = timedelta(days=day)
    return [(r[0] + 1000 * day, *r[1:7], r[7] + shift, r[8] + shift) for r in rows if keep(r)]


def _sorted(frame, columns):
    return sorted(map(tuple, frame.select(*columns).collect()), key=repr)


def test_backfill_equals_one_job_a_day(spark, scratch_dir):
    # day 1 lacks the links to some pages and the list record of a car, day 2 has a single source
    keep = (lambda r: True, lambda r: r[0] not in (4, 10) and r[1] != "bmw", lambda r: r[1] == "audi")
    days = [(_on_day(yf.json_rows(), d, keep[d]), _on_day(yf.html_rows(), d, keep[d])) for d in range(3)]
    tables = yf.write_tables(spark, f"{scratch_dir}/all", json_captures=sum((j for j, _ in days), []), html_captures=sum((h for _, h in days[:2]), []))
    out = f"{scratch_dir}/backfill"
    rows = feed_backfill_by_day(spark, tables, out)

    last, quarantine = {}, []
    one = f"{scratch_dir}/daily"
    for d, (json_rows, html_rows) in enumerate(days):
        data = yf.write_tables(spark, f"{scratch_dir}/{d}", json_captures=json_rows, html_captures=html_rows)
        day = date(2026, 3, 2) + timedelta(days=d)
        found = q.all_sources_feed_job(spark, data, one).collect()
        last |= {r.dealer_name: [] for r in found}
        for r in found:
            last[r.dealer_name].append((*(r[c] for c in [*FEED_COLUMNS, "source"]), day))
        quarantine += [(*r, day) for r in _sorted(spark.read.parquet(f"{one}/quarantine"), ["level", "source", "capture_id", "pos", "reasons"])]
    assert len({r[-1] for x in last.values() for r in x}) > 1
    assert _sorted(rows, rows.columns) == sorted((r for x in last.values() for r in x), key=repr)
    assert _sorted(read_dealer_feeds(spark, f"{out}/feeds"), FEED_COLUMNS) == _sorted(read_dealer_feeds(spark, f"{one}/feeds"), FEED_COLUMNS)
    written = _sorted(spark.read.parquet(f"{out}/quarantine"), ["level", "source", "capture_id", "pos", "reasons", "run_day"])
    assert written == sorted(quarantine, key=repr)


def test_an_earlier_run_reads_what_is_parsed_already(spark, scratch_dir):
    # two made-up days, the second with more pages than the first
    first = [_on_day(rows, 0, lambda r: r[0] not in (4, 10)) for rows in (yf.json_rows(), yf.html_rows())]
    second = [_on_day(rows, 1, lambda r: True) for rows in (yf.json_rows(), yf.html_rows())]
    both = yf.write_tables(spark, f"{scratch_dir}/both", json_captures=first[0] + second[0], html_captures=first[1] + second[1])
    alone = yf.write_tables(spark, f"{scratch_dir}/first", json_captures=first[0], html_captures=first[1])
    start = min(r[7] for rows in second for r in rows)
    assert max(r[7] for rows in first for r in rows) < start
    earlier = CaptureRun(spark, both).fetched_before(F.lit(start))
    assert "BatchEvalPython" not in earlier.all_listings()._jdf.queryExecution().executedPlan().toString()
    for found, wanted in ((earlier.all_listings(), CaptureRun(spark, alone).all_listings()), (earlier.quarantine_all(), CaptureRun(spark, alone).quarantine_all())):
        assert _sorted(found, found.columns) == _sorted(wanted, found.columns) != []
