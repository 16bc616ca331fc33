"""Audi and mercedes JSON responses to listing records, with record-level quarantine.

Bodies are parsed once each with a declared schema of text leaves (numbers keep their JSON
spelling) after a strict one-object check, then vehicle arrays are exploded. Dedupe and the
list x detail join shuffle only slim record columns keyed by capture id or car id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockfeed.functions import fields as fx
from stockfeed.functions.json import is_json_object, numbers_as_text
from stockfeed.schemas import AUDI_VEHICLE, MERCEDES_DETAIL, MERCEDES_PRODUCT
from stockfeed.sources.captures import kept_captures

_AUDI_LIST = f"struct<vehicleBasic: array<{AUDI_VEHICLE}>>"
# The dealer coordinates once more as raw JSON values, so the address object writes numbers as numbers.
_AUDI_PLACES = "struct<vehicleBasic: array<struct<dealer: struct<geoLocation: struct<lat: variant, lon: variant>>>>>"
_MERCEDES_LIST = f"struct<products: array<{MERCEDES_PRODUCT}>>"

MERCEDES_PDP_BASE = "https://www.mb-shop.example/en-au/shop/vehicle/pdp"
MERCEDES_DETAIL_BASE = "https://api.mb-shop.example/v2/products"


# Id of audi vehicles that come without one.
NO_VEHICLE_ID = "no_car_id"


def _reasons(*pairs: tuple[Column, str]) -> Column:
    codes = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for cond, code in pairs])
    return F.array_sort(F.array_distinct(F.filter(codes, lambda c: c.isNotNull())))


def _list_pages(json_captures: DataFrame, source: str) -> DataFrame:
    return json_captures.filter((F.col("source") == source) & (F.col("kind") == "list"))


def _kept(pages: DataFrame, json_captures: DataFrame) -> DataFrame:
    """Pages kept by the one-capture-per-URL rule (slim semi-join on capture id)."""
    return pages.join(kept_captures(json_captures, "json_captures"), "capture_id", "left_semi")


# --------------------------------------------------------------------------- audi


def audi_elements(json_captures: DataFrame, kept: bool = True) -> DataFrame:
    """One row per vehicleBasic element of parsable audi list pages: ``v``, its dealer's ``place`` and keys.

    With ``kept`` only pages kept by the one-capture-per-URL rule are read.
    """
    pages = _list_pages(json_captures, "audi")
    if kept:
        pages = _kept(pages, json_captures)
    parsed = pages.select(
        "capture_id",
        "url",
        "fetched_at",
        F.when(is_json_object(F.col("body")), F.from_json(numbers_as_text(F.col("body")), _AUDI_LIST)).alias("j"),
        F.from_json("body", _AUDI_PLACES)["vehicleBasic"].alias("places"),
    )  # the generator drops pages without the array; a filter would parse each body once more
    return parsed.select(
        "capture_id",
        F.col("url").alias("page_url"),
        "fetched_at",
        "places",
        F.posexplode("j.vehicleBasic").alias("pos0", "v"),
    ).select(
        "capture_id", "page_url", "fetched_at", (F.col("pos0") + 1).alias("pos"), "v",
        F.get("places", F.col("pos0"))["dealer"]["geoLocation"].alias("place"),
    )


def audi_reasons(v: Column) -> Column:
    missing = [
        (v[k].isNull(), f"missing:{k}")
        for k in ("symbolicCarline", "modelCode", "extColor", "used", "gearType", "dealer")
    ]
    no_url = F.exists(
        v["pictures"], lambda p: ~F.coalesce(F.map_contains_key(p, F.lit("url")), F.lit(False))
    )
    return _reasons(*missing, (fx.bad_first_price(v["typedPrices"]), "bad_price"), (no_url, "picture_without_url"))


def audi_records(json_captures: DataFrame, image_base: str | None = None, kept: bool = True) -> DataFrame:
    """Every audi vehicle element as a listing record plus ``reasons`` (empty when mappable)."""
    base = image_base or fx.default_image_base("audi")
    v = F.col("v")
    geo, place = v["dealer"]["geoLocation"], F.col("place")
    vehicle_id = F.coalesce(v["decodedCarId"], F.lit(NO_VEHICLE_ID))
    image_urls = fx.head_images(F.transform(v["pictures"], lambda p: p["url"]))
    address = F.to_json(
        F.struct(
            place["lat"].alias("latitude"),
            place["lon"].alias("longitude"),
            F.coalesce(v["dealer"]["city"], F.lit("")).alias("city"),
            F.lit("").alias("region"),
            F.lit("Australia").alias("country"),
            v["dealer"]["street"].alias("arr1"),
        ),
        {"ignoreNullFields": "false"},
    )
    recs = audi_elements(json_captures, kept).select(
        F.lit("audi").alias("source"),
        "capture_id",
        "pos",
        "page_url",
        "fetched_at",
        F.lit(None).cast("string").alias("seed_id"),
        audi_reasons(v).alias("reasons"),
        v["weblink"].alias("url"),
        fx.first_price_or_zero(v["typedPrices"]).alias("price"),
        v["symbolicCarline"]["description"].alias("title"),
        v["modelCode"]["description"].alias("description"),
        F.lit("demo").alias("state_of_vehicle"),
        F.coalesce(v["symbolicCarlineGroup"]["description"], F.lit("")).alias("model"),
        v["extColor"]["description"].alias("exterior_color"),
        v["used"]["mileage"].alias("mileage_value"),
        v["modelYear"].alias("year"),
        fx.joined_fuels(v["io"]["fuels"]).alias("fuel_type"),
        v["gearType"]["description"].alias("transmission"),
        F.lit("").alias("vin"),
        vehicle_id.alias("vehicle_id"),
        F.lit("").alias("rego"),
        F.lit("").alias("comments"),
        v["dealer"]["name"].alias("dealer_name"),
        F.lit("").alias("fb_page_id"),
        F.lit("Audi").alias("Make"),
        F.lit("KM").alias("mileage_unit"),
        F.coalesce(v["bodyType"]["description"], F.lit("")).alias("body_style"),
        F.coalesce(v["driveType"]["description"], F.lit("")).alias("drivetrain"),
        F.lit("").alias("availability"),
        geo["lat"].alias("latitude"),
        geo["lon"].alias("longitude"),
        address.alias("Address"),
        *fx.hosted_image_columns(image_urls, vehicle_id, base),
        image_urls.alias("image_urls"),
    )
    return recs


# --------------------------------------------------------------------------- mercedes


def mercedes_elements(json_captures: DataFrame, kept: bool = True) -> DataFrame:
    """One row per products element of parsable mercedes list pages."""
    pages = _list_pages(json_captures, "mercedes")
    if kept:
        pages = _kept(pages, json_captures)
    parsed = pages.select(
        "capture_id",
        F.col("url").alias("page_url"),
        "fetched_at",
        F.when(is_json_object(F.col("body")), F.from_json(numbers_as_text(F.col("body")), _MERCEDES_LIST)).alias("j"),
    )
    return parsed.select(
        "capture_id", "page_url", "fetched_at", F.posexplode("j.products").alias("pos0", "v")
    ).select("capture_id", "page_url", "fetched_at", (F.col("pos0") + 1).alias("pos"), "v")


def mercedes_reasons(v: Column) -> Column:
    pos0 = F.get(v["pointOfServices"], 0)
    return _reasons(
        (v["categories"].isNull(), "missing:categories"),
        (F.get(v["classifications"], 0).isNull(), "missing:classifications"),
        (pos0.isNull() | pos0["displayName"].isNull(), "no_dealer"),
        (v["code"].isNull(), "missing:code"),
    )


def mercedes_records(json_captures: DataFrame, image_base: str | None = None,
                     pdp_base: str = MERCEDES_PDP_BASE, kept: bool = True) -> DataFrame:
    """Every mercedes product element as a partial listing plus ``reasons``."""
    base = image_base or fx.default_image_base("mercedes")
    v = F.col("v")
    features0 = F.get(v["classifications"], 0)["features"]
    pos0 = F.get(v["pointOfServices"], 0)
    image_urls = fx.head_images(
        F.filter(F.transform(v["images"], lambda i: i["url"]), lambda u: u.isNotNull())
    )
    return mercedes_elements(json_captures, kept).select(
        "capture_id",
        "pos",
        "page_url",
        "fetched_at",
        mercedes_reasons(v).alias("reasons"),
        v["code"].alias("vehicle_id"),
        F.concat(F.lit(pdp_base + "/"), v["code"]).alias("url"),
        F.coalesce(v["price"]["value"], F.lit("")).alias("price"),
        v["name"].alias("title"),
        v["description"].alias("description"),
        fx.vehicle_state(v["categories"]).alias("state_of_vehicle"),
        v["model"].alias("model"),
        fx.feature_value(features0, "Colour").alias("exterior_color"),
        v["mileage"]["value"].alias("mileage_value"),
        v["modelYear"].alias("year"),
        fx.feature_value(features0, "Fuel Type").alias("fuel_type"),
        v["gearBox"].alias("transmission"),
        v["vin"].alias("vin"),
        F.lit("Available").alias("availability"),
        F.lit("Mercedes-Benz").alias("Make"),
        F.coalesce(v["mileage"]["unit"], F.lit("KM")).alias("mileage_unit"),
        F.coalesce(v["bodyType"], F.lit("")).alias("body_style"),
        F.lit("Automatic").alias("drivetrain"),
        pos0["displayName"].alias("pos_name"),
        pos0["address"]["town"].alias("pos_town"),
        pos0["address"]["line1"].alias("pos_line1"),
        pos0["address"]["country"]["name"].alias("pos_country"),
        *fx.hosted_image_columns(image_urls, v["code"], base),
        image_urls.alias("image_urls"),
    )


MERCEDES_LIST_COLUMNS = [
    "vehicle_id", "url", "price", "title", "description", "state_of_vehicle", "model",
    "exterior_color", "mileage_value", "year", "fuel_type", "transmission", "vin",
    "availability", "Make", "mileage_unit", "body_style", "drivetrain", "pos_name", "pos_town",
    "pos_line1", "pos_country", "image_0", "image_1", "image_2", "image_3", "image_4", "image_urls",
]


def mercedes_list_map(records: DataFrame, *within: str) -> DataFrame:
    """One partial listing per code (and value of ``within``): the latest list record (fetch time, capture id, position).

    ``records`` are :func:`mercedes_records` rows; those with reasons are left out.
    """
    recs = records.filter(F.size("reasons") == 0)
    latest = recs.groupBy("vehicle_id", *within).agg(
        F.max_by(F.struct(*MERCEDES_LIST_COLUMNS[1:], "capture_id", "pos", "fetched_at"),
                 F.struct("fetched_at", "capture_id", "pos")).alias("r")
    )
    return latest.select("vehicle_id", *within, "r.*")


def car_id_from_url(url: Column) -> Column:
    """Path segment after '/products/' and before '?'."""
    return F.when(url.contains("/products/"), F.regexp_extract(url, r"/products/([^?]*)", 1))


def mercedes_detail_rows(json_captures: DataFrame) -> DataFrame:
    """Every mercedes detail response parsed once: car id, strict parse flag, rego, comments."""
    d = json_captures.filter((F.col("source") == "mercedes") & (F.col("kind") == "detail"))
    # columns of their own, so that a body is parsed once for all fields
    d = d.withColumn("parse_ok", is_json_object(F.col("body")))
    d = d.withColumn("j", F.when(F.col("parse_ok"), F.from_json(numbers_as_text(F.col("body")), MERCEDES_DETAIL)))
    j = F.col("j")
    return d.select(
        "capture_id",
        "url",
        "fetched_at",
        car_id_from_url(F.col("url")).alias("car_id"),
        "parse_ok",
        fx.feature_value(F.get(j["classifications"], 0)["features"], "Registration Number").alias("rego"),
        fx.feature_value(F.get(j["classifications"], 1)["features"], "Dealer comments").alias("comments"),
    )


def first_details(detail_rows: DataFrame, *within: str) -> DataFrame:
    """Registration and dealer comments of the first parsable detail per car id (and value of ``within``)."""
    d = detail_rows.filter(F.col("parse_ok") & F.col("car_id").isNotNull())
    first = d.groupBy("car_id", *within).agg(
        F.min_by(F.struct("rego", "comments", "fetched_at", "capture_id"),
                 F.struct("fetched_at", "capture_id")).alias("r")
    )
    return first.select("car_id", *within, "r.rego", "r.comments", "r.fetched_at",
                        F.col("r.capture_id").alias("detail_capture_id"))


def list_detail_join(list_map: DataFrame, detail_rows: DataFrame, *within: str) -> DataFrame:
    """Inner join of list records and first details on car id (and ``within``); only complete pairs remain."""
    det = first_details(detail_rows, *within).select(
        F.col("car_id").alias("vehicle_id"), *within, "rego", "comments",
        F.col("fetched_at").alias("detail_fetched_at"),
    )
    return list_map.join(det, ["vehicle_id", *within], "inner")


def mercedes_dealers(dealer_dim_last: DataFrame) -> DataFrame:
    """Mercedes rows of the last-wins dealer dimension, keyed by exact dealer name."""
    return dealer_dim_last.filter(F.col("dealer_file") == "mercedes").select(
        F.col("dealer_name").alias("d_name"),
        F.col("fb_page_id").alias("d_fb_page_id"),
        F.col("latitude").alias("d_latitude"),
        F.col("longitude").alias("d_longitude"),
        F.col("address").alias("d_address"),
    )


def enrich_with_dealers(listings: DataFrame, dealers: DataFrame) -> DataFrame:
    """Attach mercedes dealer columns by exact display name; unknown dealers keep the row.

    The dealer file is a small fixed dimension: it is broadcast after a size check, so the
    listings are never shuffled for this lookup.
    """
    from stockfeed.session import broadcast_if_small

    j = listings.filter(F.col("pos_name").isNotNull()).join(
        broadcast_if_small(dealers), F.col("pos_name") == F.col("d_name"), "left"
    )
    matched = F.col("d_name").isNotNull()
    built = fx.address_json(
        F.col("d_latitude"),
        F.col("d_longitude"),
        F.coalesce(F.col("pos_town"), F.lit("")),
        F.lit(""),
        F.coalesce(F.col("pos_country"), F.lit("")),
        F.coalesce(F.col("pos_line1"), F.lit("")),
    )
    return j.select(
        "*",
        F.col("pos_name").alias("dealer_name"),
        F.when(matched, F.col("d_fb_page_id")).alias("fb_page_id"),
        F.when(matched, F.col("d_latitude")).alias("latitude"),
        F.when(matched, F.col("d_longitude")).alias("longitude"),
        F.when(matched, F.coalesce(F.col("d_address"), built)).alias("Address"),
        matched.alias("matched"),
    ).drop("d_name", "d_fb_page_id", "d_latitude", "d_longitude", "d_address")
