"""Named queries over a folder of captured tables: each takes (spark, data_dir) and returns a
DataFrame with the columns its docstring names. Jobs that write outputs take ``out_dir``
(default: a fresh folder under the session's shared ``spark.checkpoint.dir``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockfeed.functions import fields as fx
from stockfeed.functions import markup
from stockfeed.functions.json import is_json_object, numbers_as_text
from stockfeed.jobs.run import HTML_SOURCES, LISTING_COLUMNS, SOURCES, CaptureRun
from stockfeed.operators import dealers as dl
from stockfeed.operators import html_sources as hs
from stockfeed.operators import json_sources as js
from stockfeed.operators import links as lk
from stockfeed.operators import pages as pg
from stockfeed.schemas import FEED_COLUMNS
from stockfeed.session import broadcast_if_small, run_dir
from stockfeed.sinks.feed import (
    DEALER_DIR,
    image_manifest,
    read_dealer_feeds,
    write_dealer_feeds,
    write_image_manifest,
    write_quarantine,
)
from stockfeed.sources.captures import capture_dedupe as _capture_dedupe
from stockfeed.sources.captures import read_html_captures

FEED_OUT = FEED_COLUMNS + ["source"]


# ====================================================================== captures and quality


def capture_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """table, url, source, kind, seed_id, capture_id, fetched_at, captures."""
    r = CaptureRun(spark, data_dir)
    return _capture_dedupe(r.json, r.html)


def capture_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """table, source, kind, url, reason, capture_id: captures that cannot be read.

    The rows are written to ``out_dir``/quarantine and read back."""
    return _written(CaptureRun(spark, data_dir).capture_validation(), out_dir)


def _written(quarantine: DataFrame, out_dir: str | None) -> DataFrame:
    spark = quarantine.sparkSession
    out = f"{out_dir or run_dir(spark, 'quarantine')}/quarantine"
    write_quarantine(quarantine, out)
    return spark.read.schema(quarantine.schema).parquet(out)


def capture_report(spark: SparkSession, data_dir: str, late_after_hours: int = 24) -> DataFrame:
    """Per (source, kind): rows, distinct urls, repeats, refetches, late rows, failures, span."""
    r = CaptureRun(spark, data_dir)
    slim = r.json.select("source", "kind", "url", "capture_id", "fetched_at", "landed_at").unionByName(
        r.html.select("source", "kind", "url", "capture_id", "fetched_at", "landed_at")
    )
    late = F.col("landed_at") > F.col("fetched_at") + F.expr(f"INTERVAL {int(late_after_hours)} HOURS")
    base = slim.groupBy("source", "kind").agg(
        F.count("*").alias("rows"),
        F.count_distinct("url").alias("distinct_urls"),
        # Rows equal in capture_id are copies, so distinct whole rows = distinct capture ids.
        (F.count("*") - F.count_distinct("capture_id")).alias("repeated_rows"),
        F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("late_rows"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    refetched = (
        slim.groupBy("source", "kind", "url").agg(F.count_distinct("capture_id").alias("n"))
        .groupBy("source", "kind").agg(F.sum(F.when(F.col("n") > 1, 1).otherwise(0)).cast("bigint").alias("refetched_urls"))
    )
    failed = r.capture_validation().groupBy("source", "kind").agg(
        F.count_distinct("capture_id").alias("failed")
    )
    return (
        base.join(refetched, ["source", "kind"], "left")
        .join(failed, ["source", "kind"], "left")
        .select(
            "source", "kind", "rows", "distinct_urls", "repeated_rows",
            F.coalesce("refetched_urls", F.lit(0)).cast("bigint").alias("refetched_urls"),
            "late_rows",
            F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"),
            "first_fetch", "last_fetch",
        )
    )


# ====================================================================== JSON field queries


def _audi_elements(spark, data_dir) -> DataFrame:
    return js.audi_elements(CaptureRun(spark, data_dir).json)


def first_price_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """price, capture_id, pos per audi vehicle element."""
    return _audi_elements(spark, data_dir).select(
        fx.first_price_or_zero(F.col("v.typedPrices")).alias("price"), "capture_id", "pos"
    )


def fuel_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """fuel_type, capture_id, pos per audi vehicle element."""
    return _audi_elements(spark, data_dir).select(
        fx.joined_fuels(F.col("v.io.fuels")).alias("fuel_type"), "capture_id", "pos"
    )


def feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """vehicle_id, colour, fuel, capture_id, pos per mercedes product element."""
    e = js.mercedes_elements(CaptureRun(spark, data_dir).json)
    feats = F.get(F.col("v.classifications"), 0)["features"]
    return e.select(
        F.col("v.code").alias("vehicle_id"),
        fx.feature_value(feats, "Colour").alias("colour"),
        fx.feature_value(feats, "Fuel Type").alias("fuel"),
        "capture_id", "pos",
    )


def vehicle_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """vehicle_id, state_of_vehicle, capture_id, pos per product element with categories."""
    e = js.mercedes_elements(CaptureRun(spark, data_dir).json).filter(F.col("v.categories").isNotNull())
    return e.select(
        F.col("v.code").alias("vehicle_id"), fx.vehicle_state(F.col("v.categories")).alias("state_of_vehicle"),
        "capture_id", "pos",
    )


def audi_listing_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """30 listing columns + image_urls per mappable audi vehicle element."""
    return CaptureRun(spark, data_dir).listings("audi").select(*LISTING_COLUMNS)


def audi_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """capture_id, pos, vehicle_id, reasons of audi elements that cannot be mapped."""
    return CaptureRun(spark, data_dir).audi_record_quarantine()


def mercedes_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """capture_id, pos, vehicle_id, reasons of mercedes products that cannot reach a feed."""
    return CaptureRun(spark, data_dir).mercedes_record_quarantine()


def mercedes_list_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """One partial listing per code (latest list record)."""
    return CaptureRun(spark, data_dir).mercedes_list.select(*js.MERCEDES_LIST_COLUMNS)


def mercedes_detail_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """car_id, rego, comments, fetched_at of the first parsable detail per car id."""
    return CaptureRun(spark, data_dir).mercedes_first_details.select("car_id", "rego", "comments", "fetched_at")


def list_detail_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """List records joined to their first detail; complete pairs only."""
    cols = ["vehicle_id", "url", "price", "title", "description", "state_of_vehicle", "model",
            "exterior_color", "mileage_value", "year", "fuel_type", "transmission", "vin", "rego",
            "comments", "pos_name", "image_0", "image_1", "image_2", "image_3", "image_4", "image_urls"]
    return CaptureRun(spark, data_dir).mercedes_joined.select(*cols)


def list_detail_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """vehicle_id, problem (no_detail / bad_detail / no_list), detail_captures."""
    r = CaptureRun(spark, data_dir)
    lst = r.mercedes_list.select("vehicle_id", F.lit(True).alias("has_list"))
    det = r.mercedes_details.filter(F.col("car_id").isNotNull()).groupBy(
        F.col("car_id").alias("vehicle_id")
    ).agg(
        F.count_distinct("capture_id").alias("detail_captures"),
        F.max(F.col("parse_ok").cast("int")).alias("any_ok"),
    )
    j = lst.join(det, "vehicle_id", "full")
    problem = (
        F.when(F.col("has_list").isNotNull() & F.col("detail_captures").isNull(), F.lit("no_detail"))
        .when(F.col("has_list").isNotNull() & (F.col("any_ok") == 0), F.lit("bad_detail"))
        .when(F.col("has_list").isNull() & (F.col("any_ok") == 1), F.lit("no_list"))
    )
    return j.select(
        "vehicle_id", problem.alias("problem"),
        F.coalesce("detail_captures", F.lit(0)).cast("bigint").alias("detail_captures"),
    ).filter(F.col("problem").isNotNull())


def mercedes_detail_requests(spark: SparkSession, data_dir: str,
                             detail_base: str = js.MERCEDES_DETAIL_BASE) -> DataFrame:
    """car_id, url, captured: one detail request per distinct list code."""
    r = CaptureRun(spark, data_dir)
    codes = js.mercedes_elements(r.json).select(F.col("v.code").alias("car_id")).filter(
        F.col("car_id").isNotNull()
    ).distinct()
    req = codes.select("car_id", F.concat(F.lit(detail_base + "/"), "car_id", F.lit("?fields=FULL")).alias("url"))
    captured = r.json.filter((F.col("source") == "mercedes") & (F.col("kind") == "detail")).select(
        "url", F.lit(True).alias("hit")
    ).distinct()
    return req.join(captured, "url", "left").select(
        "car_id", "url", F.coalesce("hit", F.lit(False)).alias("captured")
    )


# ====================================================================== dealers


def dealer_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dealer rows deduplicated per (dealer_file, dealer_name), the later line winning."""
    return CaptureRun(spark, data_dir).dealers_last.select(
        "dealer_file", "dealer_name", "url", "fb_page_id", "make", "mileage_unit", "body_style",
        "drivetrain", "availability", "latitude", "longitude", "address", "row_id", "line_no",
    )


def dealer_dimension_load(spark: SparkSession, data_dir: str,
                          autosports_base: str = dl.AUTOSPORTS_BASE) -> DataFrame:
    """All dealer files as one dimension with seed URLs."""
    return dl.dealer_dimension(CaptureRun(spark, data_dir).dealer_rows, autosports_base)


def seed_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """source, seed_url and the ten dealer columns of every HTML crawl start."""
    return CaptureRun(spark, data_dir).seed_plan.select(
        "source", "seed_url", "dealer_name", *dl.DEALER_COLUMNS
    )


def dealer_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """vehicle_id, dealer_name, fb_page_id, latitude, longitude, Address, matched."""
    return CaptureRun(spark, data_dir).mercedes_enriched.select(
        "vehicle_id", "dealer_name", "fb_page_id", "latitude", "longitude", "Address", "matched"
    )


def dealer_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """pos_name, suggestion, listings of mercedes dealer names missing from the dealer file."""
    r = CaptureRun(spark, data_dir)
    return dl.dealer_match_report(r.mercedes_enriched, r.dealers_last)


def seed_page_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept jaguar/landrover/autosports page with its seed dealer row's columns."""
    r = CaptureRun(spark, data_dir)
    pages = r.kept_keys.filter(F.col("source").isin("jaguar", "landrover", "autosports")).select(
        "source", "url", "seed_id", "capture_id"
    )
    j = dl.attach_seed_dealers(pages, r.seed_plan)
    return j.select(
        "source", "url", F.col("seed_dealer_name").alias("dealer_name"),
        *[F.col(f"seed_{c}").alias(c) for c in dl.DEALER_COLUMNS], "capture_id", "matched",
    )


# ====================================================================== page extraction


def _distinct_of(spark, data_dir, sources=None, kinds=None, all_rules=False) -> DataFrame:
    """Element matches and script values of each page of these sources and kinds."""
    return CaptureRun(spark, data_dir, all_rules=all_rules, sources=sources, kinds=kinds).distinct


def _scripts_of(spark, data_dir, sources=None, kinds=None) -> DataFrame:
    """Script values alone, which need no element parse."""
    return CaptureRun(spark, data_dir, sources=sources, kinds=kinds).distinct_scripts


def element_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element-rule match: capture_id, source, rule, pos, eid, parent, attr, text, texts."""
    d = _distinct_of(spark, data_dir, all_rules=True)
    return d.select("capture_id", "source", F.explode("matches").alias("m")).select(
        "capture_id", "source", "m.rule", "m.pos", "m.eid", "m.parent", "m.attr", "m.text", "m.texts"
    )


def all_hrefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """href, capture_id, pos of every href attribute in document order."""
    return lk.all_hrefs(_distinct_of(spark, data_dir, all_rules=True)).select("href", "capture_id", "pos")


def resolve_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """base, href, link, capture_id, pos: every href resolved against its page URL."""
    return lk.resolve_links(_distinct_of(spark, data_dir, all_rules=True)).select("base", "href", "link", "capture_id", "pos")


def offsite_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """source, link, host, capture_id, pos of links on an allowed domain of the page's source."""
    r = CaptureRun(spark, data_dir, all_rules=True)
    return lk.offsite_filter(lk.resolve_links(r.distinct), r.domains)


def jsonld_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """First JSON-LD block of each page and its vehicle fields as text."""
    d = _scripts_of(spark, data_dir)
    j = F.when(F.col("jsonld_ok"), hs.jsonld_fields(F.col("jsonld")))
    return d.select(
        F.col("jsonld").alias("block"),
        *[j[c].alias(c) for c in ["sku", "name", "description", "itemCondition", "model", "color",
                                   "fuelType", "vehicleTransmission", "vehicleIdentificationNumber"]],
        j["offers"]["price"].alias("price"),
        "capture_id",
        F.col("jsonld_ok").alias("parse_ok"),
    )


def title_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """name, year, capture_id for JSON-LD blocks with a name."""
    j = jsonld_extract(spark, data_dir).filter(F.col("name").isNotNull())
    return j.select("name", fx.title_year(F.col("name")).alias("year"), "capture_id")


def nth_script(spark: SparkSession, data_dir: str, ns: tuple[int, ...] = (2, 7)) -> DataFrame:
    """script_text, capture_id, n for each page and each n."""
    html = CaptureRun(spark, data_dir).html
    scripts = markup.script_texts(F.col("html"))
    per_page = html.select(
        "capture_id",
        F.explode(F.array(*[F.struct(F.lit(n).alias("n"), F.get(scripts, n - 1).alias("t")) for n in ns])).alias("s"),
    )
    return per_page.select(F.col("s.t").alias("script_text"), "capture_id", F.col("s.n").alias("n")).dropDuplicates(
        ["capture_id", "n"]
    )


def datalayer_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """source, payload, capture_id, parse_ok, fields of bmw/autosports detail pages."""
    d = _scripts_of(spark, data_dir, ("bmw", "autosports"), ("detail",))
    return d.select(
        "source", F.col("datalayer").alias("payload"), "capture_id", F.col("datalayer_ok").alias("parse_ok"),
        F.when(F.col("datalayer_ok"), pg.datalayer_fields(F.col("datalayer"))).otherwise(
            F.create_map().cast("map<string,string>")
        ).alias("fields"),
    )


def embedded_dealer_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """name, streetAddress, addressLocality, addressRegion, capture_id, parse_ok (bmw details)."""
    from stockfeed.schemas import EMBEDDED_DEALER

    d = _scripts_of(spark, data_dir, ("bmw",), ("detail",))
    e = F.when(F.col("dealer_ok"), F.from_json(numbers_as_text(F.trim(F.col("script7"))), EMBEDDED_DEALER))
    return d.select(
        e["name"].alias("name"), e["streetAddress"].alias("streetAddress"),
        e["address"]["addressLocality"].alias("addressLocality"),
        e["address"]["addressRegion"].alias("addressRegion"),
        "capture_id", F.col("dealer_ok").alias("parse_ok"),
    )


def comment_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """capture_id, texts of jaguar/landrover detail pages."""
    d = _distinct_of(spark, data_dir, pg.JLR, ("detail",))
    return d.select("capture_id", pg.comment_texts(F.col("matches")).alias("texts"))


def odometer_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """value, capture_id: odometer digits of jaguar/landrover detail pages, 'N/A' when absent."""
    d = _scripts_of(spark, data_dir, pg.JLR, ("detail",))
    return d.select(F.col("odometer").alias("value"), "capture_id")


def rego_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """value, capture_id: registration of jaguar/landrover detail pages, 'N/A' when absent."""
    d = _scripts_of(spark, data_dir, pg.JLR, ("detail",))
    return d.select(F.col("rego").alias("value"), "capture_id")


def gallery_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """source, capture_id, urls of detail pages by their source's gallery rule."""
    d = _distinct_of(spark, data_dir, HTML_SOURCES, ("detail",))
    return d.select("source", "capture_id", pg.gallery_urls(F.col("matches")).alias("urls"))


DEFAULT_LABELS = ("Vehicle Description:", "Vehicle:", "Odometer:", "Registration:", "VIN:")


def label_value_lookup(spark: SparkSession, data_dir: str, labels: tuple[str, ...] = DEFAULT_LABELS) -> DataFrame:
    """label, value, capture_id for autosports detail pages."""
    d = _distinct_of(spark, data_dir, ("autosports",), ("detail",))
    x = d.select("capture_id", "matches", F.explode(F.array(*[F.lit(label) for label in labels])).alias("label"))
    return x.select("label", pg.label_value(F.col("matches"), F.col("label")).alias("value"), "capture_id")


def odometer_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    """mileage_value, capture_id of autosports detail pages."""
    d = _distinct_of(spark, data_dir, ("autosports",), ("detail",))
    return d.select(fx.odometer_clean(pg.label_value(F.col("matches"), "Odometer:")).alias("mileage_value"), "capture_id")


def price_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """price, capture_id of autosports detail pages with a parsable data layer."""
    d = _distinct_of(spark, data_dir, ("autosports",), ("detail",)).filter("datalayer_ok")
    p = pg.datalayer_fields(F.col("datalayer"))["dd_stock_price"]
    return d.select(fx.price_with_fallback(p, pg.first_own_text(F.col("matches"), "full_price")).alias("price"), "capture_id")


# ====================================================================== links and crawl


def detail_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """source, page_url, seed_id, href, link, capture_id, pos of kept list pages."""
    return _list_pages(spark, data_dir).detail_links


def next_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """source, page_url, seed_id, href, next_url, capture_id, pos of kept list pages."""
    return lk.next_page_links(_list_pages(spark, data_dir).kept)


def vehicles_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """source, url, seed_id, capture_id, links, distinct_links per kept list page."""
    return lk.vehicles_per_page(_list_pages(spark, data_dir).kept)


def _list_pages(spark: SparkSession, data_dir: str) -> CaptureRun:
    """The captured list pages, which are all that a crawl has to parse."""
    return CaptureRun(spark, data_dir, kinds=("list",))


def frontier_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """source, url, kind, seed_ids, found_on of on-site links not captured yet."""
    r = _list_pages(spark, data_dir)
    return lk.frontier_step(r.kept, read_html_captures(spark, data_dir), r.domains)


def crawl_to_fixpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """source, seed_url, url, kind, depth of every captured page reached from a seed."""
    r = CaptureRun(spark, data_dir)
    return lk.crawl_to_fixpoint(_list_pages(spark, data_dir).kept, r.seed_plan, r.domains, pages=r.kept_keys)


def unreached_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """source, url, problem ('orphan' / 'missing'), seed_id."""
    r = CaptureRun(spark, data_dir)
    links = _list_pages(spark, data_dir).detail_links
    details = r.kept_keys.filter((F.col("kind") == "detail") & F.col("source").isin(*HTML_SOURCES)).select(
        "source", "url", "seed_id"
    )
    linked = links.select("source", "seed_id", F.col("link").alias("url")).distinct()
    orphan = details.join(linked, ["source", "seed_id", "url"], "left_anti").select(
        "source", "url", F.lit("orphan").alias("problem"), "seed_id"
    )
    onsite = lk.allowed_links(links, r.domains)
    captured = r.html.select("url").distinct()
    missing = onsite.select("source", F.col("link").alias("url"), "seed_id").join(
        captured, "url", "left_anti"
    ).groupBy("source", "url").agg(F.min("seed_id").alias("seed_id")).select(
        "source", "url", F.lit("missing").alias("problem"), "seed_id"
    )
    return orphan.unionByName(missing)


# ====================================================================== mappings and listings


def jlr_detail_map(spark: SparkSession, data_dir: str) -> DataFrame:
    r = CaptureRun(spark, data_dir, sources=pg.JLR, kinds=("detail",))
    return r.detail_map(pg.JLR).select(*LISTING_COLUMNS)


def bmw_detail_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return CaptureRun(spark, data_dir, sources=("bmw",), kinds=("detail",)).detail_map("bmw").select(*LISTING_COLUMNS)


def autosports_detail_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return CaptureRun(spark, data_dir, sources=("autosports",), kinds=("detail",)).detail_map("autosports").select(*LISTING_COLUMNS)


def _every_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six sources' listing rows, linked or not, so that list pages of HTML sources need no parse."""
    run = CaptureRun(spark, data_dir)
    run.page_rules = pg.LISTING_RULES
    return run.listing_union()


def listing_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six sources' listing rows in one record type, duplicates kept."""
    return _every_listing(spark, data_dir).select(*FEED_COLUMNS, "source", "image_urls")


def images_head_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """source, vehicle_id, image_0..image_4, image_urls of every listing_union row."""
    u = _every_listing(spark, data_dir)
    return u.select("source", "vehicle_id", *[f"image_{i}" for i in range(5)], "image_urls")


def address_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """source, vehicle_id, Address of audi, bmw and mercedes listings.

    Audi and bmw listings carry an object built from the record. A mercedes listing has the text of
    its dealer's row, an object where that row has no address, and NULL where no dealer matches.
    """
    with_address = F.col("source").isin("audi", "bmw", "mercedes")
    return _every_listing(spark, data_dir).filter(with_address).select("source", "vehicle_id", "Address")


def typed_listing_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """source, vehicle_id, dealer_name and typed price, mileage, year, coordinates."""
    u = _every_listing(spark, data_dir)
    return u.select(
        "source", "vehicle_id", "dealer_name",
        fx.typed_price(F.col("price")).alias("price"),
        fx.typed_whole(F.col("mileage_value")).alias("mileage_value"),
        fx.typed_year(F.col("year")).alias("year"),
        fx.typed_double(F.col("latitude")).alias("latitude"),
        fx.typed_double(F.col("longitude")).alias("longitude"),
    )


# ====================================================================== feed jobs


def run_feed_job(run: CaptureRun, sources, out_dir: str | None = None, files_per_dealer: int = 1) -> DataFrame:
    """Parse once, write listings, then manifest (first), per-dealer feeds and quarantine.

    Returns the exported listing rows (30 feed columns + source), read from the written table.
    """
    spark = run.spark
    out = out_dir or run_dir(spark, "feed")
    run.materialize(html=any(s in HTML_SOURCES for s in sources),
                    json=any(s in ("audi", "mercedes") for s in sources), sources=sources)
    rows = run.all_listings(sources)
    rows.write.mode("overwrite").parquet(f"{out}/listings")
    table = spark.read.parquet(f"{out}/listings")
    exported = table.filter(F.col("dealer_name").isNotNull())
    write_image_manifest(exported, f"{out}/manifest")
    write_dealer_feeds(exported, f"{out}/feeds", files_per_dealer=files_per_dealer)
    no_dealer = table.filter(F.col("dealer_name").isNull())
    write_quarantine(run.quarantine_all(sources, no_dealer=no_dealer), f"{out}/quarantine")
    return exported.select(*FEED_OUT)


def _union_all(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def audi_feed_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return run_feed_job(CaptureRun(spark, data_dir, sources=("audi",)), ("audi",), out_dir)


def mercedes_feed_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return run_feed_job(CaptureRun(spark, data_dir, sources=("mercedes",)), ("mercedes",), out_dir)


def jlr_feed_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 sources: tuple[str, ...] = ("jaguar", "landrover")) -> DataFrame:
    return run_feed_job(CaptureRun(spark, data_dir, sources=sources), sources, out_dir)


def bmw_feed_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return run_feed_job(CaptureRun(spark, data_dir, sources=("bmw",)), ("bmw",), out_dir)


def autosports_feed_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return run_feed_job(CaptureRun(spark, data_dir, sources=("autosports",)), ("autosports",), out_dir)


def all_sources_feed_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         files_per_dealer: int = 1) -> DataFrame:
    return run_feed_job(CaptureRun(spark, data_dir), SOURCES, out_dir, files_per_dealer)


def dealer_csv_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Feed rows as written: the 30 columns read back from the per-dealer CSV files."""
    out = out_dir or run_dir(spark, "feed")
    rows = all_sources_feed_job(spark, data_dir, out)
    dealers = rows.select(F.col("dealer_name").alias(DEALER_DIR)).distinct()
    back = read_dealer_feeds(spark, f"{out}/feeds")
    return back.join(broadcast_if_small(dealers), DEALER_DIR, "left_semi").select(*FEED_COLUMNS)


def image_manifest_query(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """source, vehicle_id, image_url, file_name, idx of the exported listings' images."""
    out = out_dir or run_dir(spark, "feed")
    all_sources_feed_job(spark, data_dir, out)
    return spark.read.parquet(f"{out}/manifest")


def quarantine_all(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """level, source, capture_id, pos, reasons of every quarantined page and record.

    The rows are written to ``out_dir``/quarantine and read back."""
    return _written(CaptureRun(spark, data_dir).write_kept().quarantine_all(), out_dir)


# ====================================================================== run reports


def _feed(spark, data_dir) -> DataFrame:
    return CaptureRun(spark, data_dir).write_kept().feed_listings()


def listings_per_dealer(spark: SparkSession, data_dir: str) -> DataFrame:
    """dealer_name, listings, distinct_vehicles, sources, with_images."""
    f = _feed(spark, data_dir)
    return f.groupBy("dealer_name").agg(
        F.count("*").alias("listings"),
        F.count_distinct("vehicle_id").alias("distinct_vehicles"),
        F.array_sort(F.collect_set("source")).alias("sources"),
        F.count("image_0").alias("with_images"),
    )


def duplicate_listing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """source, vehicle_id, rows, dealers, prices, identical for repeated vehicle ids."""
    f = _feed(spark, data_dir)
    return f.groupBy("source", "vehicle_id").agg(
        F.count("*").alias("rows"),
        F.array_sort(F.collect_set("dealer_name")).alias("dealers"),
        F.array_sort(F.collect_set("price")).alias("prices"),
        (F.count_distinct(F.struct(*FEED_COLUMNS)) == 1).alias("identical"),
    ).filter(F.col("rows") > 1)


def image_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """file_name, urls, vehicles, sources of manifest names shared by different image URLs."""
    m = image_manifest(_feed(spark, data_dir))
    return m.groupBy("file_name").agg(
        F.count_distinct("image_url").alias("urls"),
        F.count("*").alias("vehicles"),
        F.array_sort(F.collect_set("source")).alias("sources"),
    ).filter(F.col("urls") > 1)


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """source, records, fed, quarantined, unmatched, unlinked, balanced.

    The records of an HTML source are its linked detail pages. A page that cannot be read reaches
    neither feed nor record quarantine, so such a source is not balanced: the difference is what was
    lost with its pages. All figures of a source family come from conditional aggregates, which
    combine map-side, so only one small row per source crosses each shuffle.
    """
    r = CaptureRun(spark, data_dir).write_kept()
    reasons = F.size("reasons") > 0
    no_dealer = F.col("dealer_name").isNull()
    zero = F.lit(0).cast("bigint")

    audi = r.audi_records.groupBy().agg(
        F.count("*").alias("records"),
        F.count_if(~reasons & ~no_dealer).alias("fed"),
        F.count_if(reasons | no_dealer).alias("quarantined"),
    ).select(F.lit("audi").alias("source"), "records", "fed", "quarantined",
             zero.alias("unmatched"), zero.alias("unlinked"))

    detail_ids = r.mercedes_first_details.select(F.col("car_id").alias("vehicle_id"), F.lit(True).alias("_has_detail"))
    merc_records = r.mercedes_records.join(detail_ids, "vehicle_id", "left").groupBy().agg(
        F.count("*").alias("records"),
        F.count_if(reasons).alias("quarantined"),
        F.count_if(~reasons & F.col("_has_detail").isNull()).alias("unmatched"),
    ).select(F.lit("mercedes").alias("source"), "records", zero.alias("fed"), "quarantined", "unmatched",
             zero.alias("unlinked"))
    merc_listings = r.listings("mercedes").groupBy().agg(
        F.count_if(~no_dealer).alias("fed"), F.count_if(no_dealer).alias("quarantined"),
    ).select(F.lit("mercedes").alias("source"), zero.alias("records"), "fed", "quarantined",
             zero.alias("unmatched"), zero.alias("unlinked"))

    links = r.detail_links.select("source", "seed_id", F.col("link").alias("url"), F.lit(True).alias("_linked")).distinct()
    details = r.kept.filter((F.col("kind") == "detail") & F.col("source").isin(*HTML_SOURCES))
    linked = F.col("_linked").isNotNull()
    html_pages = details.select("source", "seed_id", "url").join(links, ["source", "seed_id", "url"], "left").groupBy("source").agg(
        F.count_if(linked).alias("records"), zero.alias("fed"), zero.alias("quarantined"), zero.alias("unmatched"),
        F.count_if(~linked).alias("unlinked"),
    )
    mapped = r.detail_map(HTML_SOURCES).select("source", "seed_id", "url", "capture_id", "dealer_name")
    html_listings = mapped.join(links, ["source", "seed_id", "url"], "left_semi").groupBy("source").agg(
        zero.alias("records"), F.count_if(~no_dealer).alias("fed"),
        F.count_distinct(F.when(no_dealer, F.col("capture_id"))).alias("quarantined"),
        zero.alias("unmatched"), zero.alias("unlinked"),
    )

    counts = _union_all([audi, merc_records, merc_listings, html_pages, html_listings]).groupBy("source").agg(
        *[F.sum(n).alias(n) for n in ("records", "fed", "quarantined", "unmatched", "unlinked")]
    )
    names = spark.range(1).select(F.explode(F.array(*[F.lit(s) for s in SOURCES])).alias("source"))

    def c(n):
        return F.coalesce(F.col(n), F.lit(0)).cast("bigint")

    return names.join(counts, "source", "left").select(
        "source", c("records").alias("records"), c("fed").alias("fed"), c("quarantined").alias("quarantined"),
        c("unmatched").alias("unmatched"), c("unlinked").alias("unlinked"),
        (c("records") == c("fed") + c("quarantined") + c("unmatched")).alias("balanced"),
    )


def price_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """source, vehicle_id, dealers, observations, first_price, last_price, min_price, max_price,
    distinct_prices, change, dropped.

    Prices of each audi and mercedes vehicle over every list record that carried it: refetched
    list URLs and products repeated on other pages included (the feed keeps only one capture per
    URL, this report keeps them all). Vehicles observed with a readable price at least twice
    are reported; first and last follow fetch time, then capture id and position. Records without
    an id of their own belong to no vehicle, and a price of 0 stands for none; neither counts. Every figure is a partial aggregate (map-side combined),
    so a default id shared by many records never gathers its rows in one task; the price
    sequence itself is summarised, not collected.
    """
    r = CaptureRun(spark, data_dir)
    cols = ["vehicle_id", "dealer_name", "price", "fetched_at", "capture_id", "pos"]
    audi = r.audi_parsed.select(F.lit("audi").alias("source"), *cols)
    merc = r.mercedes_parsed.withColumn("dealer_name", F.col("pos_name")).select(
        F.lit("mercedes").alias("source"), *cols
    )
    obs = audi.unionByName(merc).withColumn("amount", fx.typed_price(F.col("price"))).filter(
        (F.col("amount") != 0) & (F.col("vehicle_id") != js.NO_VEHICLE_ID)
    )
    order = F.struct("fetched_at", "capture_id", "pos")
    g = obs.groupBy("source", "vehicle_id").agg(
        F.array_sort(F.collect_set("dealer_name")).alias("dealers"),
        F.count("*").alias("observations"),
        F.min_by("amount", order).alias("first_price"),
        F.max_by("amount", order).alias("last_price"),
        F.min("amount").alias("min_price"),
        F.max("amount").alias("max_price"),
        F.count_distinct("amount").alias("distinct_prices"),
    )
    return g.filter(F.col("observations") > 1).select(
        "source", "vehicle_id", "dealers", "observations", "first_price", "last_price", "min_price",
        "max_price", "distinct_prices", (F.col("last_price") - F.col("first_price")).alias("change"),
        (F.col("last_price") < F.col("first_price")).alias("dropped"),
    )


def dealer_stock_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """source, dealer_name, day, vehicles, records.

    Stock seen per dealer per UTC day of fetch, over every capture rather than only the first
    capture of each URL, so refetched list and detail pages show the stock of the day they were
    fetched: ``vehicles`` counts distinct vehicle ids, ``records`` the mappable records that
    carried them. Audi and mercedes records come from their list pages (the display name as
    the dealer), HTML sources from their detail pages with the dealer of the page's seed or
    embedded dealer script. Records without a dealer name are left out. The day is the UTC
    date whatever the session time zone. The distinct count first combines (dealer, day,
    vehicle) map-side, so a dealer holding a large share of rows is reduced before it meets
    in one task.
    """
    r = CaptureRun(spark, data_dir)
    cols = ["vehicle_id", "dealer_name", "fetched_at"]
    ok = F.size("reasons") == 0
    parts = [
        r.audi_parsed.filter(ok).select(F.lit("audi").alias("source"), *cols),
        r.mercedes_parsed.filter(ok).withColumn("dealer_name", F.col("pos_name")).select(
            F.lit("mercedes").alias("source"), *cols
        ),
        r.detail_map(HTML_SOURCES, r.distinct).select("source", *cols),
    ]
    tz = spark.conf.get("spark.sql.session.timeZone")
    day = F.to_date(F.to_utc_timestamp(F.col("fetched_at"), tz))
    seen = _union_all(parts).filter(F.col("dealer_name").isNotNull()).withColumn("day", day)
    return seen.groupBy("source", "dealer_name", "day").agg(
        F.count_distinct("vehicle_id").alias("vehicles"), F.count("*").alias("records")
    )


DAY_MICROS = 86_400_000_000


def landing_delay_bucket(micros: Column) -> Column:
    """Whole days between fetch and landing, as a label: under 1 day, 1 to 2 days, ..."""
    days = F.floor(micros / F.lit(DAY_MICROS))
    return (
        F.when(days < 1, F.lit("under 1 day"))
        .when(days < 3, F.concat(days.cast("string"), F.lit(" to "), (days + 1).cast("string"), F.lit(" days")))
        .otherwise(F.lit("3 days or more"))
    )


def late_landing_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """source, delay, feed_rows, max_delay_hours.

    How much of the feed depends on captures that landed late. A feed row's delay is the
    largest landing delay (landed_at - fetched_at) among the captures its content came from:
    the audi list page, the mercedes list page and the first detail response of the product,
    or the HTML detail page. Rows are counted per source and delay bucket; the rows beyond
    "under 1 day" are those a stream that gives up on data more than a day late would miss.
    The capture index is joined by capture id (a shuffle on both sides, both grow with the
    captures); nothing is broadcast.
    """
    r = CaptureRun(spark, data_dir).write_kept()
    lag = F.unix_micros("landed_at") - F.unix_micros("fetched_at")
    json_lag = r.json_index.select("capture_id", lag.alias("lag"))
    html_lag = r.html.select("capture_id", lag.alias("lag")).dropDuplicates(["capture_id"])

    def feed(*sources: str) -> DataFrame:
        return r.feed_listings(sources).select("source", "capture_id", "vehicle_id")

    audi = feed("audi").join(json_lag, "capture_id")
    detail_lag = r.mercedes_first_details.select(
        F.col("car_id").alias("vehicle_id"), F.col("detail_capture_id").alias("capture_id")
    ).join(json_lag, "capture_id").select("vehicle_id", F.col("lag").alias("detail_lag"))
    mercedes = feed("mercedes").join(json_lag, "capture_id").join(
        detail_lag, "vehicle_id"
    ).select("source", "capture_id", "vehicle_id", F.greatest("lag", "detail_lag").alias("lag"))
    html = feed(*HTML_SOURCES).join(html_lag, "capture_id")

    rows = _union_all([d.select("source", "lag") for d in (audi, mercedes, html)])
    return rows.groupBy("source", landing_delay_bucket(F.col("lag")).alias("delay")).agg(
        F.count("*").alias("feed_rows"),
        F.round(F.max("lag") / F.lit(3_600_000_000), 1).alias("max_delay_hours"),
    )


def feed_field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """source, column, rows, missing, blank: how often each feed column is empty per source.

    Over the rows the feeds export. ``missing`` counts NULL cells, ``blank`` cells that are
    empty or only white space; both are written as empty text, so together they are the
    share of the column a feed consumer does not get. One aggregation per source with
    map-side partial counts, then the small result is turned into one row per column.
    White space here is ASCII: space, tab, line breaks, vertical tab and form feed.
    """
    feed = _feed(spark, data_dir)
    aggs = [F.count("*").alias("rows")]
    for i, c in enumerate(FEED_COLUMNS):
        v = F.col(c).cast("string")
        aggs.append(F.count_if(v.isNull()).alias(f"missing_{i}"))
        aggs.append(F.count_if(v.rlike(r"^[ \t\n\x0B\f\r]*$")).alias(f"blank_{i}"))
    per_source = feed.groupBy("source").agg(*aggs)
    cells = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"missing_{i}").alias("missing"), F.col(f"blank_{i}").alias("blank"))
        for i, c in enumerate(FEED_COLUMNS)
    ])
    return per_source.select("source", "rows", F.inline(cells)).select(
        "source", "column", "rows", "missing", "blank"
    )


def seed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """source, seed_url, dealer_name, list_pages, detail_pages, listings per seed."""
    r = CaptureRun(spark, data_dir).write_kept()
    plan = r.seed_plan.select("source", "seed_url", "dealer_name")
    pages = r.html.groupBy("source", F.col("seed_id").alias("seed_url")).agg(
        F.count_distinct(F.when(F.col("kind") == "list", F.col("url"))).alias("list_pages"),
        F.count_distinct(F.when(F.col("kind") == "detail", F.col("url"))).alias("detail_pages"),
    )
    feeds = r.feed_listings(HTML_SOURCES)
    listed = feeds.groupBy("source", F.col("seed_id").alias("seed_url")).agg(F.count("*").alias("listings"))
    known = plan.join(pages, ["source", "seed_url"], "left").join(listed, ["source", "seed_url"], "left")
    extra = pages.join(plan, ["source", "seed_url"], "left_anti").join(listed, ["source", "seed_url"], "left").select(
        "source", "seed_url", F.lit(None).cast("string").alias("dealer_name"), "list_pages", "detail_pages", "listings")
    def c(n):
        return F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n)

    return known.select("source", "seed_url", "dealer_name", c("list_pages"), c("detail_pages"), c("listings")).unionByName(
        extra.select("source", "seed_url", "dealer_name", c("list_pages"), c("detail_pages"), c("listings"))
    )
