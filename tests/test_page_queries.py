"""Links, page values and dealer seeds of made-up pages, against values read off the pages by hand."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stockfeed.jobs import queries as q
from stockfeed.jobs.run import CaptureRun
from stockfeed.operators import elements
from stockfeed.operators.dealers import BMW_START
from stockfeed.operators.elements import PAGES_AT_ONCE, Rule, Step, few_pages, parse_page
from tests import capture_fixtures as cf
from tests import yard_fixtures as yf


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return yf.write_tables(spark, str(tmp_path_factory.mktemp("yard")))


def _rows(frame, *columns):
    return [tuple(r) for r in frame.select(*columns).collect()]


def test_every_href_in_document_order_and_where_it_leads(spark, folder):
    hrefs = sorted(_rows(q.all_hrefs(spark, folder).filter("capture_id = 30"), "pos", "href"))
    assert hrefs == [(k, href) for k, (href, _) in enumerate(yf.BMW_LINKS, 1)]
    links = sorted(_rows(q.resolve_links(spark, folder).filter("capture_id = 30"), "pos", "base", "href", "link"))
    assert links == [(k, BMW_START, href, link) for k, (href, link) in enumerate(yf.BMW_LINKS, 1)]


def test_links_to_other_sites_are_left_out(spark, folder):
    kept = sorted(_rows(q.offsite_filter(spark, folder).filter("capture_id = 30"), "pos", "link", "host"))
    assert kept == [
        (k, link, "www.bmw-harbour.example") for k, (_, link) in enumerate(yf.BMW_LINKS, 1) if "elsewhere" not in link
    ]


def test_vehicles_and_next_pages_of_list_pages(spark, folder):
    counts = set(_rows(q.vehicles_per_page(spark, folder), "url", "links", "distinct_links"))
    assert counts == {(BMW_START, 5, 4), (yf.LR_SEED, 1, 1), (cf.AS_SEED, 1, 1)}
    following = set(_rows(q.next_page_links(spark, folder), "page_url", "href", "next_url"))
    assert following == {
        (BMW_START, "?page=2", BMW_START + "?page=2"),
        (yf.LR_SEED, "/list?page=2", yf.LR + "/list?page=2"),
        (cf.AS_SEED, None, cf.AS_SEED),  # no next link: the page itself
    }


def test_frontier_holds_on_site_links_without_a_capture(spark, folder):
    found = _rows(q.frontier_step(spark, folder), "source", "url", "kind", "seed_ids", "found_on")
    assert sorted(found) == [
        ("bmw", yf.B3, "detail", [BMW_START], 1),
        ("bmw", BMW_START + "?page=2", "list", [BMW_START], 1),
        ("landrover", yf.LR + "/list?page=2", "list", [yf.LR_SEED], 1),
    ]


def test_elements_of_a_gallery(spark, folder):
    found = q.element_extract(spark, folder).filter("capture_id = 31 and rule = 'gallery'")
    assert sorted(_rows(found, "pos", "attr")) == [(i + 1, f"https://media.example/b/{i}.jpg") for i in range(6)]


def test_vehicle_block_of_pages(spark, folder):
    blocks = {r.capture_id: r for r in q.jsonld_extract(spark, folder).collect()}
    assert set(blocks) == {30, 31, 32, 40, 41, 42, 50, 51, 52}
    assert (blocks[41].sku, blocks[41]["name"], blocks[41].price, blocks[41].parse_ok) == ("L1", "2019 Discovery", "81000", True)
    assert (blocks[31].block, blocks[31].sku, blocks[31].parse_ok) == (None, None, False)
    years = set(_rows(q.title_year(spark, folder), "capture_id", "year"))
    assert years == {(41, "2019"), (42, "")}


def test_data_layer_and_dealer_scripts(spark, folder):
    layers = {r.capture_id: r for r in q.datalayer_json(spark, folder).collect()}
    assert {k: r.parse_ok for k, r in layers.items()} == {31: True, 32: True, 51: True, 52: False}
    assert layers[31].fields == {k: str(v) for k, v in yf.BMW_CAR.items()}
    assert layers[52].payload is None and layers[52].fields == {}
    dealers = _rows(q.embedded_dealer_json(spark, folder), "capture_id", "name", "streetAddress", "addressLocality",
                    "addressRegion", "parse_ok")
    assert sorted(dealers) == [
        (31, "BMW Harbour", "5 Quay St", "Sydney", "NSW", True),
        (32, None, None, None, None, False),
    ]


def test_comments_images_and_labelled_values(spark, folder):
    comments = dict(_rows(q.comment_texts(spark, folder), "capture_id", "texts"))
    assert comments == {k: ["Tow & go", "Two ", " keys"] for k in (41, 42)}
    images = dict(_rows(q.gallery_images(spark, folder), "capture_id", "urls"))
    assert images[31] == [f"https://media.example/b/{i}.jpg" for i in range(6)]
    assert images[51] == ["https://media.example/s/0.jpg"] and images[41] == images[52] == []
    labels = {(r.capture_id, r.label): r.value for r in q.label_value_lookup(spark, folder).collect()}
    assert labels == {
        (51, "Vehicle Description:"): "2020 Q5 TDI", (51, "Vehicle:"): "Audi Q5", (51, "Odometer:"): "75,629 kms",
        (51, "Registration:"): "REG1", (51, "VIN:"): "WAU1",
        **{(52, label): None for label in q.DEFAULT_LABELS},
    }
    assert dict(_rows(q.odometer_strip(spark, folder), "capture_id", "mileage_value")) == {51: "75629 ", 52: None}
    assert dict(_rows(q.price_fallback(spark, folder), "capture_id", "price")) == {51: " 42106 "}


def test_dealer_files_to_seeds_and_pages(spark, folder):
    dimension = {(r.dealer_file, r.dealer_name): r for r in q.dealer_dimension_load(spark, folder).collect()}
    assert len(dimension) == 5
    mercedes = dimension["mercedes", "Mercedes-Benz Harbour"]
    assert (mercedes.fb_page_id, mercedes.line_no, mercedes.seed_url) == ("200000000000002", 5, None)
    plan = set(_rows(q.seed_request_plan(spark, folder), "source", "seed_url", "dealer_name", "fb_page_id"))
    assert plan == {
        ("jaguar", cf.JAG_SEED, "Jaguar Harbour", "100000000000001"),
        ("landrover", yf.LR_SEED, "Land Rover Harbour", "300000000000001"),
        ("autosports", cf.AS_SEED, cf.AS_NAME, " "),
        ("autosports", yf.NO_PAGES_SEED, "Name Only Motors", None),
        ("bmw", BMW_START, None, None),
    }
    pages = set(_rows(q.seed_page_join(spark, folder), "capture_id", "dealer_name", "latitude", "matched"))
    assert pages == {(k, "Land Rover Harbour", "-33.81", True) for k in (40, 41, 42)} | {
        (k, cf.AS_NAME, "-33.90", True) for k in (50, 51, 52)
    }


def test_dealer_names_that_miss_the_file(spark, folder):
    assert set(_rows(q.dealer_match_report(spark, folder), "pos_name", "suggestion", "listings")) == {
        ("Unknown Motors", None, 1),
        ("mercedes-benz  HARBOUR ", "Mercedes-Benz Harbour", 1),
    }


def test_unknown_marked_sections_do_not_end_a_page():
    rules = [Rule("link", (Step("a"),), attr="href")]
    page = "<a href='1'></a><![x y]><a href='2'></a><![if !IE]><a href='3'></a><![endif]><!x><!><a href='4'></a><![ "
    assert [m["attr"] for m in parse_page(page, rules)] == ["1", "2", "3", "4"]


@given(st.lists(st.sampled_from(["<", ">", "!", "[", "]", "--", "/", "?", "a", " href=", "'", '"', "&", "#x", ";", "p", "\0", "script", "é"])))
def test_no_markup_stops_the_parser(parts):
    rules = [Rule("link", (Step("a"),), attr="href", text=True), Rule("text", (Step("p"),), own_texts=True)]
    assert parse_page("<a href='1'>x</a>" + "".join(parts), rules)[0]["attr"] == "1"


def test_a_task_parses_few_pages_at_a_time():
    pages = pa.RecordBatch.from_pydict({"html": [f"<p>{i}</p>" for i in range(10_050)]})
    parts = list(few_pages([pages, pages.slice(0, 0), pages.slice(7, 3)]))
    assert max(part.num_rows for part in parts) == PAGES_AT_ONCE <= 1_000
    assert pa.Table.from_batches(parts) == pa.Table.from_batches([pages, pages.slice(7, 3)])


def test_plain_tags_read_as_the_tolerant_parser_reads_them(monkeypatch):
    # made-up markup, broken on purpose
    page = (
        '<ul><li class="a" id="1">one<li class="a">two &amp; three</li></ul><p class="a">x<div class="a" title="1 > 0">y</p>'
        '<textarea><b class="a">z</b></textarea><script>"<i class=\'a\'>"</script><B CLASS=a>w</B ><br class="a"/><p class="a" class="b'
    )
    rules = [Rule("a", (Step(cls="a"),), attr="class", text=True)]
    found = parse_page(page, rules)
    monkeypatch.setattr(elements, "PLAIN_PIECE", re.compile("(?!)"))
    assert found == parse_page(page, rules)
    monkeypatch.setattr(elements, "PLAIN_START", re.compile("(?!)"))
    monkeypatch.setattr(elements, "PLAIN_END", re.compile("(?!)"))
    assert found == parse_page(page, rules) and len(found) > 5


def test_plain_pages_need_no_tolerant_parser(monkeypatch):
    # a made-up page
    page = (
        '<!DOCTYPE html><html lang="en"><head><title>Cars</title></head><body><a href="/?a=1&amp;b=2">A &amp; B</a>'
        '<script>if (a < b) { c("<a>") }</script>\n<ul><li>VIN: <span class="info">X1</span></li></ul><br></body></html>'
    )
    rules = [Rule("link", (Step("a"),), attr="href", text=True), Rule("info", (Step("li"), Step("span", cls="info")), text=True)]
    left = []
    monkeypatch.setattr(elements._PageParser, "feed", lambda self, rest: left.append(rest))
    assert [(m["attr"], m["text"]) for m in parse_page(page, rules)] == [("/?a=1&b=2", "A & B"), (None, "X1")]
    assert left == ["</html>"]


def test_pages_go_to_python_a_few_at_a_time_and_without_their_other_columns(spark, folder):
    pages = spark.read.parquet(f"{folder}/html_captures.parquet")
    found = elements.extract_elements(pages, [Rule("link", (Step("a"),), attr="href")], keep=("capture_id", "fetched_at"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "Arrow" not in plan  # an Arrow batch holds 10,000 pages
    assert found.filter("size(matches) > 0").count() > 0


def test_detail_pages_of_all_sources_are_mapped_in_one_pass(spark, folder):
    for query in (q.dealer_stock_by_day, q.listing_union):
        plan = query(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
        assert len([line for line in plan.splitlines() if "Relation [" in line and "html#" in line]) == 1


def test_reports_parse_the_pages_once(spark, folder):
    for report in (q.listings_per_dealer, q.feed_field_completeness, q.late_landing_impact, q.seed_coverage, q.feed_reconciliation):
        plan = report(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan  # they read the kept pages, which were parsed and written before


def test_kept_list_pages_are_found_without_parsing_the_others(spark, scratch_dir):
    # a made-up address that was a vehicle page first and a list page later
    rows = yf.html_rows()
    early = next(r for r in rows if r[2] == "list")
    rows.append((900, early[1], "detail", *early[3:7], cf._ts(-600), cf._ts(-500)))
    run = CaptureRun(spark, yf.write_tables(spark, scratch_dir, html_captures=rows))
    expected = run.kept.filter("kind = 'list'")
    assert sorted(_rows(run.kept_lists, "url", "capture_id")) == sorted(_rows(expected, "url", "capture_id"))
    assert early[3] not in {r.url for r in run.kept_lists.collect()}
