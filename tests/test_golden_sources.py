"""End-to-end mapping of every source over a tiny made-up capture folder, row by row."""

from __future__ import annotations

import json
import os

import pytest

from stockfeed.functions.fields import default_image_base
from stockfeed.jobs import queries as q
from tests import capture_fixtures as cf


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return cf.write_capture_folder(spark, str(tmp_path_factory.mktemp("captures")))


def _by(rows, key):
    return {r[key]: r.asDict() for r in rows}


def test_capture_dedupe_keeps_first_fetch(spark, folder):
    rows = _by(q.capture_dedupe(spark, folder).collect(), "url")
    assert rows[cf.AUDI_LIST_URL]["capture_id"] == 1
    assert rows[cf.AUDI_LIST_URL]["captures"] == 2
    assert rows[cf.JAG_DETAIL]["captures"] == 1
    assert rows[cf.MB_DETAIL.format("MB1")]["capture_id"] == 5
    assert len(rows) == 10


def test_audi_listing_map(spark, folder):
    rows = _by(q.audi_listing_map(spark, folder).collect(), "vehicle_id")
    assert set(rows) == {"AU1", "no_car_id"}
    a = rows["AU1"]
    base = default_image_base("audi")
    assert a["price"] == "54990"
    assert a["title"] == "A4 Avant" and a["description"] == "A4 Avant 40 TFSI"
    assert a["model"] == "A4" and a["exterior_color"] == "Mythos Black"
    assert a["mileage_value"] == "1200" and a["year"] == "2023"
    assert a["fuel_type"] == "Petrol, Electric"
    assert a["state_of_vehicle"] == "demo" and a["Make"] == "Audi" and a["mileage_unit"] == "KM"
    assert a["vin"] == "" and a["rego"] == "" and a["comments"] == "" and a["fb_page_id"] == ""
    assert a["body_style"] == "Wagon" and a["drivetrain"] == "quattro"
    assert a["latitude"] == "-33.86" and a["longitude"] == "151.2"
    assert json.loads(a["Address"]) == {
        "latitude": -33.86, "longitude": 151.2, "city": "Sydney", "region": "",
        "country": "Australia", "arr1": "1 Main St",
    }
    assert a["image_urls"] == [f"https://media.example/a/{i}.jpg" for i in range(5)]
    assert [a[f"image_{i}"] for i in range(5)] == [f"{base}/AU1_{i}.jpg" for i in range(5)]
    b = rows["no_car_id"]
    assert b["price"] == "0" and b["fuel_type"] == "" and b["model"] == ""
    assert b["body_style"] == "" and b["image_urls"] == [] and b["image_0"] is None
    assert b["mileage_value"] == "15" and b["year"] == "2021"


def test_audi_record_quarantine(spark, folder):
    rows = [r.asDict() for r in q.audi_record_quarantine(spark, folder).collect()]
    assert rows == [{"capture_id": 1, "pos": 2, "vehicle_id": "AU2", "reasons": ["missing:extColor"]}]


def test_capture_validation_flags_unparsable_page(spark, folder):
    rows = q.capture_validation(spark, folder).collect()
    reasons = {(r["table"], r["capture_id"]): r["reason"] for r in rows}
    assert reasons[("json_captures", 3)] == "unparsable_json"
    assert ("json_captures", 1) not in reasons


def test_mercedes_list_detail_and_dealers(spark, folder):
    lst = _by(q.mercedes_list_map(spark, folder).collect(), "vehicle_id")
    assert set(lst) == {"MB1", "MB2"}
    m = lst["MB1"]
    assert m["state_of_vehicle"] == "Demonstrator"
    assert m["exterior_color"] == "Obsidian Black" and m["fuel_type"] == "Petrol"
    assert m["mileage_unit"] == "km" and m["price"] == "65000" and m["year"] == "2022"
    assert m["url"].endswith("/pdp/MB1") and m["pos_name"] == "Mercedes-Benz Harbour"
    assert lst["MB2"]["price"] == "" and lst["MB2"]["state_of_vehicle"] == ""
    assert lst["MB2"]["mileage_unit"] == "KM" and lst["MB2"]["body_style"] == ""

    quarantined = [r.asDict() for r in q.mercedes_record_quarantine(spark, folder).collect()]
    assert quarantined == [{"capture_id": 4, "pos": 3, "vehicle_id": "MB3", "reasons": ["missing:categories"]}]

    details = _by(q.mercedes_detail_map(spark, folder).collect(), "car_id")
    assert details["MB1"]["comments"] == "Nice car" and details["MB1"]["rego"] == "ABC123"

    joined = _by(q.list_detail_join(spark, folder).collect(), "vehicle_id")
    assert set(joined) == {"MB1"}

    enriched = _by(q.dealer_enrich(spark, folder).collect(), "vehicle_id")
    assert enriched["MB1"]["matched"] is True
    assert enriched["MB1"]["fb_page_id"] == "200000000000002"  # the later file row wins
    assert enriched["MB2"]["matched"] is False and enriched["MB2"]["fb_page_id"] is None

    feed = q.mercedes_feed_job(spark, folder, out_dir=_out(spark)).collect()
    assert [(r["vehicle_id"], r["rego"], r["comments"], r["source"]) for r in feed] == [
        ("MB1", "ABC123", "Nice car", "mercedes")
    ]
    # the matched dealer has no address in its winning row, so it is built from the record
    addr = json.loads(feed[0]["Address"])
    assert addr["city"] == "Sydney" and addr["arr1"] == "2 Road" and addr["latitude"] == "-33.71"


def test_list_detail_misses(spark, folder):
    rows = {(r["vehicle_id"], r["problem"]) for r in q.list_detail_misses(spark, folder).collect()}
    assert any(v == "MB2" for v, _ in rows)
    assert any(v == "MB7" for v, _ in rows)
    assert not any(v == "MB1" for v, _ in rows)


def test_jlr_detail_map(spark, folder):
    rows = _by(q.jlr_detail_map(spark, folder).collect(), "vehicle_id")
    assert set(rows) == {"J1", "J9"}
    j = rows["J1"]
    assert j["price"] == "75000" and j["title"] == "2021 F-PACE R-Dynamic" and j["year"] == "2021"
    assert j["mileage_value"] == "14659" and j["rego"] == "XYZ12"
    assert j["comments"] == "Low kms & serviced,Finance available"
    assert j["image_urls"] == ["https://media.example/j/0.jpg", "https://media.example/j/1.jpg"]
    assert j["image_0"] == default_image_base("jaguar") + "/SAJ1_0.jpg" and j["image_2"] is None
    assert j["dealer_name"] == "Jaguar Harbour" and j["fb_page_id"] == "100000000000001"
    assert j["Make"] == "Jaguar" and j["latitude"] == "-33.80"


def test_jlr_feed_keeps_only_linked_details(spark, folder):
    feed = q.jlr_feed_job(spark, folder, out_dir=_out(spark)).collect()
    assert [r["vehicle_id"] for r in feed] == ["J1"]
    unreached = {(r["url"], r["problem"]) for r in q.unreached_details(spark, folder).collect()}
    assert any(u == cf.JAG_ORPHAN for u, _ in unreached)


def test_autosports_detail_map(spark, folder):
    rows = q.autosports_detail_map(spark, folder).collect()
    assert len(rows) == 1
    a = rows[0].asDict()
    # a zero data-layer price falls back to the heading text, white space kept
    assert a["price"] == " 42106 "
    assert a["title"] == "2020 Q5 TDI" and a["description"] == "Audi Q5"
    assert a["rego"] == "REG1" and a["vin"] == "WAU1" and a["mileage_value"] == "75629 "
    assert a["comments"] == "Immaculate" and a["vehicle_id"] == "A1"
    assert a["dealer_name"] == cf.AS_NAME and a["fb_page_id"] == " "
    assert a["image_urls"] == ["https://media.example/s/0.jpg"]


def test_detail_and_next_links(spark, folder):
    links = {(r["source"], r["link"]) for r in q.detail_links(spark, folder).collect()}
    assert ("jaguar", cf.JAG_DETAIL) in links and ("autosports", cf.AS_DETAIL) in links
    nxt = {r["page_url"]: r["next_url"] for r in q.next_page_links(spark, folder).collect()}
    # the only pagination item is disabled, so the page points to itself
    assert nxt.get(cf.JAG_SEED, cf.JAG_SEED) == cf.JAG_SEED


def test_all_sources_feed_and_reconciliation(spark, folder):
    out = _out(spark)
    feed = q.all_sources_feed_job(spark, folder, out_dir=out).collect()
    assert sorted((r["source"], r["vehicle_id"]) for r in feed) == [
        ("audi", "AU1"), ("audi", "no_car_id"), ("autosports", "A1"), ("jaguar", "J1"), ("mercedes", "MB1"),
    ]
    dealers = sorted(d for d in os.listdir(os.path.join(out, "feeds")) if d.startswith("dealer="))
    assert len(dealers) == 4
    for d in dealers:
        parts = [f for f in os.listdir(os.path.join(out, "feeds", d)) if f.endswith(".csv")]
        assert len(parts) == 1
    rec = {r["source"]: r.asDict() for r in q.feed_reconciliation(spark, folder).collect()}
    assert all(r["balanced"] for r in rec.values())


def test_image_manifest(spark, folder):
    rows = q.image_manifest_query(spark, folder).collect()
    audi = sorted((r["idx"], r["file_name"]) for r in rows if r["vehicle_id"] == "AU1")
    assert audi == [(i, f"AU1_{i}.jpg") for i in range(5)]
    assert not [r for r in rows if r["vehicle_id"] == "no_car_id"]


def _out(spark):
    from stockfeed.session import run_dir

    return run_dir(spark, "golden")


def test_feed_field_completeness_counts_like_a_scan(spark, data_root):
    import os as _os

    from stockfeed.jobs.run import CaptureRun
    from stockfeed.schemas import FEED_COLUMNS

    data_dir = _os.path.join(data_root, "sf0.001")
    got = {(r["source"], r["column"]): (r["rows"], r["missing"], r["blank"])
           for r in q.feed_field_completeness(spark, data_dir).collect()}
    want: dict = {}
    for r in CaptureRun(spark, data_dir).feed_listings().collect():
        for c in FEED_COLUMNS:
            v = r[c]
            rows, missing, blank = want.get((r["source"], c), (0, 0, 0))
            want[(r["source"], c)] = (rows + 1, missing + (v is None), blank + (v is not None and v.strip(" \t\n\x0b\f\r") == ""))
    assert got == want
    assert len({s for s, _ in got}) >= 4
