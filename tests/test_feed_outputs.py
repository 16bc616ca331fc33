"""Listings, feed files, quarantine and run reports of made-up captures, worked out by hand."""

from __future__ import annotations

import csv
import glob
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockfeed.functions.fields import default_image_base
from stockfeed.jobs import queries as q
from stockfeed.operators.dealers import BMW_START
from stockfeed.schemas import FEED_COLUMNS
from stockfeed.sinks.diff import feed_diff
from stockfeed.sinks import feed as sink
from stockfeed.sinks.feed import read_dealer_feeds, write_dealer_feeds
from tests import capture_fixtures as cf
from tests import yard_fixtures as yf

FED = [
    ("audi", "AU1", "Audi Centre Harbour"), ("audi", "AU1", "Audi North"), ("audi", "no_car_id", "Audi Centre Harbour"),
    ("autosports", "A1", cf.AS_NAME), ("bmw", "B1", "BMW Harbour"), ("landrover", "L1", "Land Rover Harbour"),
    ("mercedes", "MB1", "Mercedes-Benz Harbour"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return yf.write_tables(spark, str(tmp_path_factory.mktemp("yard")))


def _rows(frame, *columns):
    return [tuple(r) for r in frame.select(*columns).collect()]


def _files(out: str) -> dict[str, list[list[str]]]:
    """Lines of each dealer's files, read without Spark."""
    found: dict[str, list[list[str]]] = {}
    for path in glob.glob(f"{out}/feeds/dealer=*/*.csv"):
        with open(path, encoding="utf-8", newline="") as f:
            found.setdefault(path.split("/dealer=")[1].split("/")[0], []).extend(csv.reader(f))
    return found


def test_bmw_listing(spark, folder):
    (car,) = q.bmw_detail_map(spark, folder).collect()
    images = {f"image_{i}": f"{default_image_base('bmw')}/WBA1_{i}.jpg" for i in range(5)}
    address = json.loads(car.Address)
    assert address == {"latitude": "", "longitude": "", "city": "Sydney", "region": "NSW", "country": "Australia", "arr1": "5 Quay St"}
    assert car.asDict() == images | {
        "url": yf.B1, "price": "64990", "title": "BMW 320i", "description": "", "state_of_vehicle": "Demo",
        "model": "3 Series", "exterior_color": "Portimao Blue", "mileage_value": "1250", "year": "2022", "fuel_type": None,
        "transmission": "Automatic", "vin": "WBA1", "vehicle_id": "B1", "rego": "", "comments": None,
        "dealer_name": "BMW Harbour", "fb_page_id": "", "Make": "BMW", "mileage_unit": "KM", "body_style": "Sedan",
        "drivetrain": "", "availability": "", "latitude": "", "longitude": "", "Address": car.Address,
        "image_urls": [f"https://media.example/b/{i}.jpg" for i in range(5)],
    }


def test_listings_of_all_sources(spark, folder):
    rows = _rows(q.listing_union(spark, folder), "source", "vehicle_id", "dealer_name")
    assert sorted(rows) == sorted([*FED, ("landrover", "L2", "Land Rover Harbour")])
    images = {(r.source, r.vehicle_id): r for r in q.images_head_pivot(spark, folder).collect() if r.vehicle_id != "AU1"}
    assert images["mercedes", "MB1"].image_1 == f"{default_image_base('mercedes')}/MB1_1.jpg"
    assert images["mercedes", "MB1"].image_2 is None and images["landrover", "L1"].image_urls == []
    cities = {(r.source, r.vehicle_id): json.loads(r.Address)["city"] for r in q.address_json(spark, folder).collect()}
    assert cities == {("audi", "AU1"): "Sydney", ("audi", "no_car_id"): "", ("bmw", "B1"): "Sydney", ("mercedes", "MB1"): "Sydney"}


def test_typed_listings(spark, folder):
    typed = {(r.source, r.vehicle_id): tuple(r)[3:] for r in q.typed_listing_view(spark, folder).collect() if r.vehicle_id != "AU1"}
    assert typed["bmw", "B1"] == (Decimal("64990.00"), 1250, 2022, None, None)
    assert typed["autosports", "A1"] == (Decimal("42106.00"), 75629, 2020, -33.9, 151.2)
    assert typed["landrover", "L2"] == (Decimal("81000.00"), None, None, -33.81, 151.11)


def test_feeds_of_single_sources(spark, folder, scratch_dir):
    for source, job in (("audi", q.audi_feed_job), ("bmw", q.bmw_feed_job), ("autosports", q.autosports_feed_job)):
        rows = _rows(job(spark, folder, f"{scratch_dir}/{source}"), "source", "vehicle_id", "dealer_name")
        assert sorted(rows) == [r for r in FED if r[0] == source]


def test_one_file_per_dealer_and_a_rerun_replaces_it(spark, folder, scratch_dir):
    back = q.dealer_csv_feed(spark, folder, scratch_dir)
    assert sorted(_rows(back, "vehicle_id", "dealer_name")) == sorted(r[1:] for r in FED)
    files = _files(scratch_dir)
    assert set(files) == {r[2] for r in FED}
    header, car = files["BMW Harbour"]
    assert header == FEED_COLUMNS
    assert car[:5] == [yf.B1, "64990", "BMW 320i", "", "Demo"] and car[FEED_COLUMNS.index("comments")] == ""
    q.dealer_csv_feed(spark, folder, scratch_dir)
    again = _files(scratch_dir)
    assert {k: sorted(v) for k, v in again.items()} == {k: sorted(v) for k, v in files.items()}


def test_quarantine_of_pages_and_records(spark, folder, scratch_dir):
    rows = _rows(q.quarantine_all(spark, folder, scratch_dir), "level", "source", "capture_id", "pos", "reasons")
    assert set((*r[:4], *r[4]) for r in rows) == {
        ("page", "audi", 3, None, "unparsable_json"),
        ("page", "bmw", 32, None, "missing_script"),
        ("page", "autosports", 52, None, "truncated_html"),
        ("record", "audi", 1, 2, "missing:extColor"),
        ("record", "mercedes", 4, 3, "missing:categories"),
    }
    assert spark.read.parquet(f"{scratch_dir}/quarantine").count() == len(rows) == 5


def test_captures_per_source_and_kind(spark, folder):
    columns = ["source", "kind", "rows", "distinct_urls", "repeated_rows", "refetched_urls", "late_rows", "failed"]
    report = {tuple(r)[:2]: tuple(r)[2:] for r in q.capture_report(spark, folder).select(*columns).collect()}
    assert report == {
        ("audi", "list"): (4, 3, 0, 1, 1, 1), ("mercedes", "list"): (2, 2, 0, 0, 0, 0), ("mercedes", "detail"): (3, 2, 0, 1, 0, 0),
        ("bmw", "list"): (1, 1, 0, 0, 0, 0), ("bmw", "detail"): (2, 2, 0, 0, 0, 1), ("landrover", "list"): (1, 1, 0, 0, 0, 0),
        ("landrover", "detail"): (2, 2, 0, 0, 0, 0), ("autosports", "list"): (1, 1, 0, 0, 0, 0),
        ("autosports", "detail"): (2, 2, 0, 0, 0, 1),
    }


def test_reports_on_the_feed(spark, folder):
    dealers = {r.dealer_name: tuple(r)[1:] for r in q.listings_per_dealer(spark, folder).collect()}
    assert dealers == {d: (1, 1, [s], int(s != "landrover")) for s, _, d in FED} | {"Audi Centre Harbour": (2, 2, ["audi"], 1)}
    assert [tuple(r) for r in q.duplicate_listing_report(spark, folder).collect()] == [
        ("audi", "AU1", 2, ["Audi Centre Harbour", "Audi North"], ["54990", "60000"], False)
    ]
    assert [tuple(r) for r in q.image_name_collisions(spark, folder).collect()] == [("AU1_0.jpg", 2, 2, ["audi"])]
    seeds = {r.seed_url: tuple(r)[3:] for r in q.seed_coverage(spark, folder).collect()}
    assert seeds == {
        BMW_START: (1, 2, 1), yf.LR_SEED: (1, 2, 1), cf.AS_SEED: (1, 2, 1), yf.NO_PAGES_SEED: (0, 0, 0), cf.JAG_SEED: (0, 0, 0),
    }


def test_changes_since_the_previous_feed(spark, scratch_dir):
    def feed(*cars):
        rows = [{"vehicle_id": i, "price": price, "dealer_name": "D", "url": f"/{i}", "comments": comments} for i, price, comments in cars]
        return spark.createDataFrame([tuple(r.get(c) for c in FEED_COLUMNS) for r in rows], ", ".join(f"{c} string" for c in FEED_COLUMNS))

    write_dealer_feeds(feed(("same", "1", ""), ("cheaper", "9", None), ("sold", "5", 'a "quoted"\nline')), scratch_dir)
    now = feed(("same", "1", None), ("cheaper", "8", None), ("fresh", "7", None))
    changes = _rows(feed_diff(spark, scratch_dir, now), "vehicle_id", "change", "old_price", "new_price")
    assert set(changes) == {("cheaper", "changed", "9", "8"), ("sold", "removed", "5", None), ("fresh", "new", None, "7")}


def test_feeds_are_the_files_that_sparks_writer_makes(spark, scratch_dir):
    # made-up names and cells that need escapes or quotes
    names = ["", "A/B: Söhne [1]", "a=b%20'\"{}^#?*\\", " outer ", "tab\there", "same", "Same"]
    cells = ["", None, 'a "quoted"\nline', " white ", "x,y", "\\", '"', "#1", "line\r\nend\n"]
    rows = [tuple({"dealer_name": n, "url": c, "title": c, "image_4": c}.get(k) for k in FEED_COLUMNS) for n in names for c in cells]
    listings = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in FEED_COLUMNS))
    old = listings.filter("title is null")
    for files in (1, 2):  # with several files for each dealer, Spark writes them
        write_dealer_feeds(listings, f"{scratch_dir}/{files}/feeds", files_per_dealer=files)
    one, several = (_files(f"{scratch_dir}/{files}") for files in (1, 2))
    assert one.keys() == several.keys() and len(one) == len(names)
    header = list(FEED_COLUMNS)
    for dealer, lines in one.items():
        assert lines[0] == header and sorted(lines[1:]) == sorted(x for x in several[dealer] if x != header)
    assert len(glob.glob(f"{scratch_dir}/1/feeds/dealer=*/*")) == len(names)

    # a rerun replaces the dealers that it has, also where there were more files
    for files in (1, 2):
        write_dealer_feeds(old.filter("dealer_name = 'same'"), f"{scratch_dir}/{files}/feeds")
        after = _files(f"{scratch_dir}/{files}")
        assert len([x for x in after.pop("same") if x != header]) == 1 and len(after) == len(names) - 1
        assert all(len([x for x in lines if x != header]) == len(cells) for lines in after.values())


def test_several_tasks_write_and_read_the_file_of_a_large_dealer(spark, scratch_dir, monkeypatch):
    # made-up cells that need quotes or have line breaks
    cells = ['a "quoted"\nline', "x,y", '"', "line\r\nend\n", "plain", "Söhne\r", None, "", " white ", "\\", '\n"\n']
    names = ["Large: [1] 100%"] * 40 + ["small"]
    rows = [tuple({"dealer_name": n, "url": c, "title": f"{k}", "image_4": c}.get(f) for f in FEED_COLUMNS) for k, n in enumerate(names) for c in cells]
    listings = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in FEED_COLUMNS))
    write_dealer_feeds(listings, f"{scratch_dir}/whole/feeds")
    whole = _rows(read_dealer_feeds(spark, f"{scratch_dir}/whole/feeds"))
    monkeypatch.setattr(sink, "PART_BYTES", 997)
    _, starts = sink._parted(sink.feed_rows(listings).select(F.col("dealer_name").alias("dealer"), F.to_csv(F.struct(*FEED_COLUMNS)).alias("line")))
    assert len(starts) > 10 and {dealer for dealer, _ in starts} == {names[0]}
    write_dealer_feeds(listings, f"{scratch_dir}/parts/feeds")
    one, parted = (_files(f"{scratch_dir}/{name}") for name in ("whole", "parts"))
    assert {d: sorted(lines) for d, lines in one.items()} == {d: sorted(lines) for d, lines in parted.items()}
    assert len(glob.glob(f"{scratch_dir}/parts/feeds/dealer=*/*")) == 2
    in_parts = read_dealer_feeds(spark, f"{scratch_dir}/parts/feeds")
    assert in_parts.rdd.getNumPartitions() > 10
    assert sorted(_rows(in_parts), key=str) == sorted(whole, key=str) and len(whole) == len(rows)
