"""Jaguar, landrover, bmw and autosports detail pages to listing records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockfeed.functions import fields as fx
from stockfeed.functions.json import numbers_as_text
from stockfeed.operators.dealers import attach_seed_dealers
from stockfeed.operators.pages import (
    HTML_SOURCES,
    JLR,
    comment_texts,
    datalayer_fields,
    first_own_text,
    own_text_of_first,
    gallery_urls,
    label_value,
)
from stockfeed.schemas import EMBEDDED_DEALER, JSONLD_VEHICLE

# Labels of the autosports spec list and the listing column each one fills.
AUTOSPORTS_LABELS = ["Vehicle Description:", "Vehicle:", "Odometer:", "Registration:", "VIN:"]

_KEYS = ["source", "capture_id", "url", "seed_id", "fetched_at"]


def jsonld_fields(block: Column) -> Column:
    return F.from_json(numbers_as_text(block), JSONLD_VEHICLE)


def detail_records(page_facts: DataFrame, seed_plan: DataFrame, image_bases: dict | None = None) -> DataFrame:
    """Detail pages of all sources whose scripts can be read, as listing records.

    Jaguar and landrover pages need their JSON-LD block, autosports pages the data layer, bmw pages that and the dealer
    script. Each column is chosen by the page's source, so the pages are read once, however many sources they have.
    """
    source = F.col("source")
    jlr, bmw, autosports = source.isin(*JLR), source == "bmw", source == "autosports"
    readable = (
        F.when(jlr, F.col("jsonld_ok")).when(bmw, F.col("datalayer_ok") & F.col("dealer_ok"))
        .when(autosports, F.col("datalayer_ok"))
    )
    d = attach_seed_dealers(page_facts.filter((F.col("kind") == "detail") & readable), seed_plan).withColumns({
        "j": F.when(jlr, jsonld_fields(F.col("jsonld"))),
        "D": F.when(~jlr, datalayer_fields(F.col("datalayer"))),
        "E": F.when(bmw, F.from_json(numbers_as_text(F.trim(F.col("script7"))), EMBEDDED_DEALER)),
        "urls": fx.head_images(gallery_urls(F.col("matches"))),
        "label_vin": F.when(autosports, label_value(F.col("matches"), "VIN:")),
    })
    columns = [_jlr_columns(), _bmw_columns(), _autosports_columns()]
    vin = F.when(jlr, columns[0]["vin"]).when(bmw, columns[1]["vin"]).otherwise(columns[2]["vin"])
    return d.select(
        *_KEYS,
        *[F.when(jlr, of_jlr).when(bmw, columns[1][name]).otherwise(columns[2][name]).alias(name)
          for name, of_jlr in columns[0].items()],
        *_images(source, F.col("urls"), vin, image_bases),
        F.col("urls").alias("image_urls"),
    )


def _images(source: Column, urls: Column, key: Column, image_bases: dict | None) -> list[Column]:
    bases = image_bases or {}
    hosted = {s: fx.hosted_image_columns(urls, key, bases.get(s, fx.default_image_base(s))) for s in HTML_SOURCES}
    return [
        F.coalesce(*[F.when(source == s, columns[i]) for s, columns in hosted.items()]).alias(f"image_{i}")
        for i in range(fx.MAX_IMAGES)
    ]


def _seed_columns() -> dict[str, Column]:
    return {
        "dealer_name": F.col("seed_dealer_name"),
        "fb_page_id": F.col("seed_fb_page_id"),
        "Make": F.col("seed_make"),
        "mileage_unit": F.col("seed_mileage_unit"),
        "body_style": F.col("seed_body_style"),
        "drivetrain": F.col("seed_drivetrain"),
        "availability": F.col("seed_availability"),
        "latitude": F.col("seed_latitude"),
        "longitude": F.col("seed_longitude"),
        "Address": F.col("seed_address"),
    }


def _jlr_columns() -> dict[str, Column]:
    j = F.col("j")
    return {
        "price": j["offers"]["price"],
        "title": j["name"],
        "description": j["description"],
        "state_of_vehicle": j["itemCondition"],
        "model": j["model"],
        "exterior_color": j["color"],
        "mileage_value": F.col("odometer"),
        "year": F.when(j["name"].isNotNull(), fx.title_year(j["name"])),
        "fuel_type": j["fuelType"],
        "transmission": j["vehicleTransmission"],
        "vin": j["vehicleIdentificationNumber"],
        "vehicle_id": j["sku"],
        "rego": F.col("rego"),
        "comments": F.array_join(comment_texts(F.col("matches")), ","),
        **_seed_columns(),
    }


def _bmw_columns() -> dict[str, Column]:
    D, E, blank = F.col("D"), F.col("E"), F.lit("")
    return {
        "price": D["price"],
        "title": D["pageName"],
        "description": blank,
        "state_of_vehicle": D["state_vehicle"],
        "model": D["model"],
        "exterior_color": D["colour"],
        "mileage_value": D["kms"],
        "year": D["year"],
        "fuel_type": F.lit(None).cast("string"),
        "transmission": D["transmission"],
        "vin": D["vin"],
        "vehicle_id": D["id"],
        "rego": blank,
        "comments": F.lit(None).cast("string"),
        "dealer_name": E["name"],
        "fb_page_id": blank,
        "Make": D["mane"],
        "mileage_unit": F.lit("KM"),
        "body_style": D["body"],
        "drivetrain": blank,
        "availability": blank,
        "latitude": blank,
        "longitude": blank,
        "Address": fx.address_json(
            blank, blank, E["address"]["addressLocality"], E["address"]["addressRegion"], F.lit("Australia"), E["streetAddress"],
        ),
    }


def _autosports_columns() -> dict[str, Column]:
    D, m = F.col("D"), F.col("matches")
    return {
        "price": fx.price_with_fallback(D["dd_stock_price"], first_own_text(m, "full_price")),
        "title": label_value(m, "Vehicle Description:"),
        "description": label_value(m, "Vehicle:"),
        "state_of_vehicle": D["dd_stock_type"],
        "model": D["dd_stock_model"],
        "exterior_color": D["dd_stock_colour"],
        "mileage_value": fx.odometer_clean(label_value(m, "Odometer:")),
        "year": D["dd_stock_year"],
        "fuel_type": D["dd_stock_fuel"],
        "transmission": D["dd_stock_trans"],
        "vin": F.col("label_vin"),
        "vehicle_id": D["dd_stock_number"],
        "rego": label_value(m, "Registration:"),
        "comments": own_text_of_first(m, "stock_comment"),
        **_seed_columns(),
    }
