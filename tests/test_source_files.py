"""Field census, dealer files, the fetch plan and declared sources on small made-up inputs."""

from __future__ import annotations

import csv
from datetime import datetime

from pyspark.sql import functions as F
from stockfeed.jobs.field_census import field_census
from stockfeed.jobs.queries import frontier_step, mercedes_detail_requests
from stockfeed.jobs.refetch import refetch_plan
from stockfeed.sources.dealer_files import read_dealer_files


def test_census_counts_every_field(spark):
    early, late = datetime(2026, 3, 1), datetime(2026, 3, 2)
    bodies = [  # made up, some deliberately odd
        (late, '{"a": [{"b": 1}, {"b": "x"}, null], "\\u0063": 1, "c": {}}'),
        (early, '{"a": [{"b": 2.5e3}, {"b": 7}], "d": true, "": "\\ud800"}'),
        (early, '{"e": 1} trailing'), (early, "[1]"), (early, ""), (early, None),
        (None, '{"d": ' + "9" * 900 + "}"),
    ]
    captures = spark.createDataFrame([("s", "list", b, t) for t, b in bodies], "source string, kind string, body string, fetched_at timestamp")
    found = {(r.path, r.type): (r["values"], r.captures, r.first_seen, r.last_seen) for r in field_census(captures).collect()}
    assert found == {
        ("a", "array"): (2, 2, early, late), ("a[]", "object"): (4, 2, early, late), ("a[]", "null"): (1, 1, late, late),
        ("a[].b", "number"): (3, 2, early, late), ("a[].b", "string"): (1, 1, late, late), ("c", "object"): (1, 1, late, late),
        ("d", "boolean"): (1, 1, early, early), ("d", "number"): (1, 1, None, None), ("", "string"): (1, 1, early, early),
    }


def test_dealer_files_keep_cells_and_short_lines(spark, scratch_dir):
    rows = [["name", "fb_page_id", "Make", "Other"], ["Café \"Süd\", Nord", " ", ""], ["two\nlines", "1", "BMW", "x"], [], ["last"]]
    with open(f"{scratch_dir}/dealers.csv", "w", encoding="latin-1", newline="") as out:
        csv.writer(out).writerows(rows)
    found = read_dealer_files(spark, {"autosports": f"{scratch_dir}/dealers.csv"})
    assert [(r.line_no, r.dealer_name, r.fb_page_id, r.make, r.url) for r in found.orderBy("line_no").collect()] == [
        (2, 'Café "Süd", Nord', " ", "", None), (3, "two\nlines", "1", "BMW", None), (4, "last", None, None, None),
    ]


def test_plan_joins_the_reasons_to_fetch(spark, data_root, scratch_dir):
    data = f"{data_root}/sf0.001"
    plan = {r.url: r for r in refetch_plan(spark, data, scratch_dir).collect()}
    assert spark.read.parquet(f"{scratch_dir}/plan").count() == len(plan)
    links = {r.url for r in frontier_step(spark, data).collect()}
    products = {r.url for r in mercedes_detail_requests(spark, data).filter("not captured").collect()}
    assert {u for u, r in plan.items() if "link" in r.reasons} == links
    assert {u for u, r in plan.items() if "product" in r.reasons} == products
    # a cut-off page is fetched again unless another capture of it is whole
    html = spark.read.parquet(f"{data}/html_captures.parquet").select("url", F.lower("html").contains("</html>").alias("whole"))
    cut = {r.url for r in html.groupBy("url").agg(F.max("whole").alias("whole")).filter("not whole").collect()}
    assert cut and cut <= {u for u, r in plan.items() if "failed" in r.reasons}
