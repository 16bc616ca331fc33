"""Declared schemas of the captured inputs, the JSON bodies and the listing record."""

from __future__ import annotations

from pyspark.sql import types as T

JSON_CAPTURES = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("parent_url", T.StringType()),
        T.StructField("seed_id", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

HTML_CAPTURES = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("parent_url", T.StringType()),
        T.StructField("seed_id", T.StringType()),
        T.StructField("html", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

RUN_CAPTURES = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("market", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

DEALER_ROWS = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("dealer_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("dealer_name", T.StringType()),
        T.StructField("fb_page_id", T.StringType()),
        T.StructField("make", T.StringType()),
        T.StructField("mileage_unit", T.StringType()),
        T.StructField("body_style", T.StringType()),
        T.StructField("drivetrain", T.StringType()),
        T.StructField("availability", T.StringType()),
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
        T.StructField("address", T.StringType()),
    ]
)

ALLOWED_DOMAINS = T.StructType(
    [T.StructField("domain", T.StringType()), T.StructField("source", T.StringType())]
)

TABLE_SCHEMAS = {
    "json_captures": JSON_CAPTURES,
    "html_captures": HTML_CAPTURES,
    "run_captures": RUN_CAPTURES,
    "dealer_rows": DEALER_ROWS,
    "allowed_domains": ALLOWED_DOMAINS,
}

# Feed column order of the per-dealer CSV files (30 columns, all text).
FEED_COLUMNS = [
    "url",
    "price",
    "title",
    "description",
    "state_of_vehicle",
    "model",
    "exterior_color",
    "mileage_value",
    "year",
    "fuel_type",
    "transmission",
    "vin",
    "vehicle_id",
    "rego",
    "comments",
    "dealer_name",
    "fb_page_id",
    "Make",
    "mileage_unit",
    "body_style",
    "drivetrain",
    "availability",
    "latitude",
    "longitude",
    "Address",
    "image_0",
    "image_1",
    "image_2",
    "image_3",
    "image_4",
]

# JSON bodies. Every leaf is read as text so that numbers keep their JSON spelling.
_DESC = "struct<description: string>"

AUDI_VEHICLE = (
    "struct<weblink: string, typedPrices: array<struct<amount: string>>, "
    f"symbolicCarline: {_DESC}, symbolicCarlineGroup: {_DESC}, modelCode: {_DESC}, "
    f"extColor: {_DESC}, used: struct<mileage: string>, modelYear: string, "
    "io: struct<fuels: array<struct<fuel: string>>>, gearType: " + _DESC + ", "
    "decodedCarId: string, dealer: struct<name: string, city: string, street: string, "
    "geoLocation: struct<lat: string, lon: string>>, "
    f"bodyType: {_DESC}, driveType: {_DESC}, pictures: array<map<string, string>>>"
)
FEATURES = "array<struct<name: string, featureValues: array<struct<value: string>>>>"
CLASSIFICATIONS = f"array<struct<features: {FEATURES}>>"

MERCEDES_PRODUCT = (
    "struct<code: string, name: string, description: string, model: string, "
    "modelYear: string, price: struct<value: string>, "
    "mileage: struct<value: string, unit: string>, categories: array<struct<code: string>>, "
    f"classifications: {CLASSIFICATIONS}, gearBox: string, vin: string, bodyType: string, "
    "pointOfServices: array<struct<displayName: string, address: struct<town: string, "
    "line1: string, country: struct<name: string>>>>, images: array<struct<url: string>>>"
)
MERCEDES_DETAIL = f"struct<code: string, classifications: {CLASSIFICATIONS}>"

JSONLD_VEHICLE = (
    "struct<sku: string, name: string, description: string, itemCondition: string, "
    "model: string, color: string, fuelType: string, vehicleTransmission: string, "
    "vehicleIdentificationNumber: string, offers: struct<price: string>>"
)

EMBEDDED_DEALER = (
    "struct<name: string, streetAddress: string, "
    "address: struct<addressLocality: string, addressRegion: string>>"
)
