"""Stock history against a plain pass over the runs, and prices against their medians."""

from __future__ import annotations

import json
import re
import statistics
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from stockfeed.jobs import stock
from stockfeed.jobs.current_stock import current_stock_feed_job, image_store_sync
from stockfeed.jobs.stock import stock_history, vehicle_versions, with_median_price
from stockfeed.schemas import DEALER_ROWS, RUN_CAPTURES
from stockfeed.sources.captures import read_run_captures

DAY0 = datetime(2026, 3, 2)


def _vehicles(row):
    """(id, price, dealer) of every vehicle of a readable page, else None."""
    try:
        body = json.loads(row.body)
    except ValueError:
        return None
    cars = body.get("vehicleBasic" if row.source == "audi" else "products") if isinstance(body, dict) else None
    if not isinstance(cars, list):
        return None
    found = []
    for v in cars:
        if row.source == "audi":
            offer = v.get("decodedCarId"), ((v.get("typedPrices") or [{}])[0] or {}).get("amount"), (v.get("dealer") or {}).get("name")
        else:
            offer = v.get("code"), (v.get("price") or {}).get("value"), ((v.get("pointOfServices") or [{}])[0] or {}).get("displayName")
        price = Decimal(str(offer[1])).quantize(Decimal("0.01")) if re.fullmatch(r"[0-9.]+", str(offer[1])) else None
        found.append((offer[0], price, offer[2]))
    return found


def _history(rows):
    """Versions by walking through the runs of each market one after the other."""
    runs = defaultdict(list)
    for row in rows:
        runs[row.source, row.market, row.run_id].append(row)
    order = sorted(runs, key=lambda k: (k[:2], min(r.fetched_at for r in runs[k]), k[2]))
    versions = defaultdict(list)
    for key in order:
        start = min(r.fetched_at for r in runs[key])
        pages, seen = {}, {}
        for row in sorted(runs[key], key=lambda r: (r.fetched_at, r.capture_id)):
            number = int(re.search(r"[?&](?:start|currentPage)=(\d+)", row.url)[1]) // (100 if row.source == "audi" else 1)
            cars = _vehicles(row)
            pages[number] = max(pages.get(number, -1), -1 if cars is None else len(cars))
            seen |= {car[0]: car[1:] for car in cars or [] if car[0] is not None}
        complete = sorted(pages) == list(range(len(pages))) and min(pages.values()) >= 0 and pages[max(pages)] < 100
        for (*market, vehicle), known in versions.items():
            if tuple(market) == key[:2] and known[-1]["to"] is None and vehicle not in seen and complete:
                known[-1] |= {"to": start, "by": "absence"}
        for vehicle, offer in seen.items():
            known = versions[(*key[:2], vehicle)]
            if known and known[-1]["to"] is None and known[-1]["offer"] == offer:
                known[-1]["runs"] += 1
                continue
            if known and known[-1]["to"] is None:
                known[-1] |= {"to": start, "by": "change"}
            known.append({"offer": offer, "from": start, "to": None, "by": None, "runs": 1})
    return {(*k, n, *v["offer"], v["from"], v["to"], v["by"], v["runs"]) for k, all_ in versions.items() for n, v in enumerate(all_, 1)}


def test_history_of_captured_runs(spark, data_root, scratch_dir):
    data = f"{data_root}/sf0.001"
    found = [tuple(r) for r in stock_history(spark, data, scratch_dir).collect()]
    assert len(found) == len(set(found))
    assert set(found) == _history(read_run_captures(spark, data).collect())
    assert spark.read.parquet(f"{scratch_dir}/history").count() == len(found)


def test_only_complete_runs_prove_absence(spark):
    # made-up runs: car B leaves, comes back, changes its dealer; runs 3 and 5 prove nothing
    def page(run, number, cars, body=None):
        products = [{"code": c, "price": {"value": p}, "pointOfServices": [{"displayName": d}]} for c, p, d in cars]
        at = DAY0 + timedelta(days=run, minutes=number)
        return (run * 10 + number, run, "mercedes", "m", f"https://x.example/s?currentPage={number}", body or json.dumps({"products": products}), at)

    a, b = ("A", 10, "North"), ("B", "20.5", "North")
    rows = [
        page(1, 0, [a, b]), page(2, 0, [a]), page(3, 0, [a, b]), page(3, 1, [], "<html>"), page(4, 1, [a]),
        page(5, 0, [a] + [(f"F{i}", 1, None) for i in range(99)]), page(6, 0, [a, ("B", 20.5, "South"), (None, 1, "x")]),
    ]
    found = vehicle_versions(spark.createDataFrame(rows, RUN_CAPTURES)).filter("vehicle_id in ('A', 'B')")
    day = [DAY0 + timedelta(days=n) for n in range(7)]
    assert sorted((r.vehicle_id, r.version, r.valid_from, r.valid_to, r.ended_by, r.runs) for r in found.collect()) == [
        ("A", 1, day[1], None, None, 6),
        ("B", 1, day[1], day[2], "absence", 1),
        ("B", 2, day[3], day[6], "change", 1),
        ("B", 3, day[6], None, None, 1),
    ]
    assert vehicle_versions(spark.createDataFrame([], RUN_CAPTURES)).count() == 0


def test_median_prices(spark):
    prices = [("A4", 2020, p) for p in (10, 10, 10, 40, 50, None)] + [("A4", 2021, 7), ("A4", 2021, 8), (None, 2020, 5), ("Q5", 2020, None)]
    rows = spark.createDataFrame([("audi", str(i), "d", "Audi", *r) for i, r in enumerate(prices)],
                                 "source string, vehicle_id string, dealer_name string, make string, model string, year int, price int")
    found = with_median_price(rows.withColumn("price", F.col("price").cast("decimal(12,2)"))).collect()
    assert len(found) == len(prices)
    for r in found:
        peers = [p for m, y, p in prices if r.model and (m, y) == (r.model, r.year) and p is not None]
        median = statistics.median(peers) if peers else None
        assert (r.peers, r.median_price) == (len(peers), median)
        assert r.gap_pct == (None if median is None or r.price is None else 100 * (float(r.price) - median) / median)


def test_current_stock_shows_the_last_record_of_every_car_in_stock(spark, data_root, scratch_dir):
    data = f"{data_root}/sf0.001"
    found = {(r.source, r.market, r.vehicle_id): r for r in current_stock_feed_job(spark, data, scratch_dir).collect()}
    refused = {(r.source, r.market, r.vehicle_id): r.reasons for r in spark.read.parquet(f"{scratch_dir}/quarantine").collect()}
    captures = read_run_captures(spark, data).collect()
    stock = {(r.source, r.market, r.vehicle_id) for r in vehicle_versions(read_run_captures(spark, data)).filter("valid_to is null").collect()}
    assert found and set(found) | set(refused) == stock and not set(found) & set(refused) and all(refused.values())

    starts, last = {}, {}
    for c in captures:
        run = c.source, c.market, c.run_id
        starts[run] = min(starts.get(run, c.fetched_at), c.fetched_at)
    for c in sorted(captures, key=lambda c: (starts[c.source, c.market, c.run_id], c.run_id, c.fetched_at, c.capture_id)):
        if _vehicles(c) is not None:
            for v in json.loads(c.body)["vehicleBasic" if c.source == "audi" else "products"]:
                last[c.source, c.market, v.get("decodedCarId" if c.source == "audi" else "code")] = c.fetched_at, v
    for (source, market, vehicle), r in found.items():
        seen_at, v = last[source, market, vehicle]
        assert r.seen_at == seen_at and r.description == (v["modelCode"]["description"] if source == "audi" else v.get("description"))
        assert r.dealer_name == (v["dealer"]["name"] if source == "audi" else v["pointOfServices"][0]["displayName"])


def test_image_plan_turns_the_stored_images_into_the_needed_ones(spark, data_root, scratch_dir):
    data = f"{data_root}/sf0.001"
    captures = read_run_captures(spark, data)
    rows = captures.select("source", "market", "run_id", "fetched_at").collect()
    start = {}
    for r in rows:
        run = r.source, r.market, r.run_id
        start[run] = min(start.get(run, r.fetched_at), r.fetched_at)
    last = {max((run for run in start if run[:2] == market), key=lambda run: (start[run], run[2]))[2] for market in {run[:2] for run in start}}
    before = f"{scratch_dir}/before"
    captures.filter(~F.col("run_id").isin(*last)).write.parquet(f"{before}/run_captures.parquet")
    spark.read.parquet(f"{data}/dealer_rows.parquet").write.parquet(f"{before}/dealer_rows.parquet")

    def images(tables, out):
        current_stock_feed_job(spark, tables, out)
        listings = {(r.source, r.market, r.vehicle_id): r.image_urls for r in spark.read.parquet(f"{out}/listings").filter(F.size("reasons") == 0).collect()}
        return {(s, m, f"{v}_{i}.jpg"): url for (s, m, v), urls in listings.items() for i, url in enumerate(urls or [])}

    stored, needed = images(before, f"{scratch_dir}/a"), images(data, f"{scratch_dir}/b")
    plan = image_store_sync(spark, data, scratch_dir).collect()
    assert {r.action for r in plan} >= {"download", "delete"} and len({r[:3] for r in plan}) == len(plan)
    for r in plan:
        key = r.source, r.market, r.file_name
        assert (r.action == "download") == (key not in stored) and (r.action != "delete" or stored[key] == r.image_url)
        if r.action == "delete":
            del stored[key]
        else:
            assert stored.get(key) != r.image_url
            stored[key] = r.image_url
    assert stored == needed


def test_the_image_plan_parses_the_searches_once(spark, scratch_dir, monkeypatch):
    for name, schema in (("run_captures", RUN_CAPTURES), ("dealer_rows", DEALER_ROWS)):
        spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    parse, parsed = stock._pages, []
    monkeypatch.setattr(stock, "_pages", lambda captures: parsed.append(captures) or parse(captures))
    assert image_store_sync(spark, scratch_dir).count() == 0
    assert len(parsed) == 1
