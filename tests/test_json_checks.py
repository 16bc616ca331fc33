"""Which texts count as one JSON object, and how typed fields, scripts and coverage read odd input."""

from __future__ import annotations

import json
import os
import re

from pyspark.sql import functions as F

from stockfeed.functions import fields as fx
from stockfeed.functions import markup
from stockfeed.functions.json import is_json_object, numbers_as_text
from stockfeed.operators import json_sources as js
from stockfeed.sinks.feed import FEED_SCHEMA, empty_dealer_feeds, read_dealer_feeds, write_dealer_feeds


def test_one_json_object(spark):
    # made-up bodies, some of them broken on purpose
    cases = {
        '{"a": 1}': True, ' {"a": {"b": [1, 2]}} \n': True, '{"a": 1, "a": 2}': True, "{}": True,
        '{"a": 1}] x': False, '{"a": 1} {"b": 2}': False, '{"a": 1}, {"b": 2}': False, '{"a": 1},"x"]': False,
        '{"a": 1': False, "[1]": False, "1": False, "": False, "{'a': 1}": False, '{"a": NaN}': False, None: False,
        '{"a": "' + "x" * 21_000_000 + '"}': True,
    }
    df = spark.createDataFrame([(k, v) for k, v in cases.items()], "t string, want boolean")
    wrong = df.filter(is_json_object(F.col("t")) != F.col("want")).select(F.substring("t", 1, 40)).collect()
    assert wrong == []


def test_each_body_is_parsed_once_for_its_records(spark):
    bodies = spark.createDataFrame([], "capture_id long, source string, kind string, url string, body string, fetched_at timestamp")
    # the check for one object, the records, and for audi the places as numbers
    for records, parses in ((js.audi_records(bodies, kept=False), 3), (js.mercedes_records(bodies, kept=False), 2), (js.mercedes_detail_rows(bodies), 2)):
        assert records._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == parses


def test_numbers_keep_their_spelling(spark):
    number_texts = ["12.50", "12345678.5", "-0.0", "1E+5", "100", "12345678901234567890.10"]
    long = 'é\\" 7 \\\\' * 20_000
    body = '{"a": [' + ", ".join(number_texts) + '], "b": "no 5, \\"6\\" -", "1": {"c":7.10,"d":null,"e":true}, "f": "' + long + '", "g": 3.0}'
    fields = "a array<string>, b string, `1` struct<c string, d string, e string>, f string, g string"
    df = spark.createDataFrame([(body,), (None,)], "t string")
    found = df.select(F.from_json(numbers_as_text(F.col("t")), fields).alias("j")).first().j
    assert found.a == number_texts and found.b == 'no 5, "6" -' and tuple(found["1"]) == ("7.10", None, "true")
    assert found.f == json.loads(f'"{long}"') and found.g == "3.0"


def test_typed_price_trims_all_white_space(spark):
    df = spark.createDataFrame([("\t12.50\n",), (" ",), ("N/A",)], "t string")
    assert [r[0] and str(r[0]) for r in df.select(fx.typed_price(F.col("t"))).collect()] == ["12.50", None, None]


def test_structured_data_needs_the_type_attribute_itself(spark):
    page = '<script data-type="application/ld+json">{"a": 1}</script><script type="application/ld+json">{"b": 2}</script>'
    assert spark.createDataFrame([(page,)], "h string").select(markup.jsonld_block(F.col("h"))).first()[0] == '{"b": 2}'


def test_feed_of_a_dealer_without_listings_is_emptied(spark, scratch_dir):
    row = dict.fromkeys(FEED_SCHEMA.names)
    rows = [row | {"dealer_name": "A/B: Söhne", "vehicle_id": "1"}, row | {"dealer_name": "Other", "vehicle_id": "2"}]
    path = f"{scratch_dir}/feeds"
    write_dealer_feeds(spark.createDataFrame(rows, FEED_SCHEMA), path)
    empty_dealer_feeds(spark.createDataFrame([("A/B: Söhne",)], "dealer_name string"), path)
    assert [r.vehicle_id for r in read_dealer_feeds(spark, path).collect()] == ["2"]
    assert len([x for x in os.listdir(path) if x.startswith("dealer=")]) == 2


def _coverage(rows):
    """The same counts by a plain pass over (source, run, url, body, capture)."""
    runs: dict = {}
    for source, run, url, body, capture in rows:
        pages, off = runs.setdefault((source, run), ({}, set()))
        found = re.search(r"[?&]" + ("start" if source == "audi" else "currentPage") + r"=([^&#]*)", url or "")
        number = int(found[1]) if found and re.fullmatch("[0-9]{1,18}", found[1]) else None
        if number is None or source == "audi" and number % 100:
            off.add(capture)
            continue
        try:
            items = json.loads(body or "")
            items = items.get("vehicleBasic" if source == "audi" else "products") if isinstance(items, dict) else None
        except ValueError:
            items = None
        pages.setdefault(number // 100 if source == "audi" else number, []).append(len(items) if isinstance(items, list) else None)
    out = {}
    for key, (pages, off) in runs.items():
        expected = max(pages, default=-1) + 1
        gaps = [p for p in range(expected) if p not in pages]
        counts = [[n for n in x if n is not None] for x in pages.values()]
        out[key] = (expected, len(pages), len(gaps), gaps[0] if gaps else None, sum(not x for x in counts), sum(bool(x) and not max(x) for x in counts), len(off))
    return out
