"""Column -> Column helpers for listing fields. All run JVM-side inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_IMAGES = 5

# Category codes of mercedes products and the vehicle state each one gives.
CERTIFIED_CODE = "5_Certified"
DEMONSTRATOR_CODE = "4_Demonstrator"


def default_image_base(source: str) -> str:
    """Hosted image folder of a source's listings."""
    return f"https://feeds.carlot-images.example/{source}/images"


NUMBER_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def truncated_integer_text(amount: Column) -> Column:
    """A JSON number or decimal text truncated toward zero, as integer text; NULL if unreadable."""
    t = F.trim(amount)
    d = t.try_cast("decimal(38,6)")
    whole = F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d))
    return F.when(t.rlike(NUMBER_TEXT) & d.isNotNull(), whole.try_cast("bigint").cast("string"))


def first_price_or_zero(typed_prices: Column) -> Column:
    """Price of the first typed price truncated to a whole number; '0' when there is none."""
    first = F.get(typed_prices, 0)
    return F.when(
        typed_prices.isNull() | (F.size(typed_prices) == 0), F.lit("0")
    ).otherwise(F.when(first.isNotNull(), truncated_integer_text(first["amount"])))


def bad_first_price(typed_prices: Column) -> Column:
    """The first typed price exists but its amount is absent, null or not a number."""
    first = F.get(typed_prices, 0)
    return (F.coalesce(F.size(typed_prices), F.lit(0)) > 0) & (
        first.isNull() | truncated_integer_text(first["amount"]).isNull()
    )


def joined_fuels(fuels: Column) -> Column:
    """Fuel names of the elements that carry one, in order, joined by ', '; '' when none."""
    names = F.transform(F.filter(fuels, lambda x: x["fuel"].isNotNull()), lambda x: x["fuel"])
    return F.coalesce(F.array_join(names, ", "), F.lit(""))


def feature_value(features: Column, name: str) -> Column:
    """First value of the first feature named exactly ``name``; NULL when any step is missing."""
    hit = F.get(F.filter(features, lambda x: x["name"] == F.lit(name)), 0)
    return F.get(hit["featureValues"], 0)["value"]


def vehicle_state(categories: Column) -> Column:
    """First known category code in array order: Certified, Demonstrator, else ''."""
    known = F.filter(
        F.transform(categories, lambda x: x["code"]),
        lambda c: c.isin(CERTIFIED_CODE, DEMONSTRATOR_CODE),
    )
    code = F.get(known, 0)
    return (
        F.when(code == F.lit(CERTIFIED_CODE), F.lit("Certified"))
        .when(code == F.lit(DEMONSTRATOR_CODE), F.lit("Demonstrator"))
        .otherwise(F.lit(""))
    )


def title_year(name: Column) -> Column:
    """First white-space separated word of a title when it is all numeric characters, else ''."""
    word = F.regexp_extract(name, r"(?U)^\s*(\S+)", 1)
    return F.when(word.rlike(r"^\p{N}+$"), word).otherwise(F.lit(""))


def strip_currency(text: Column) -> Column:
    """Remove every '$' and ',' and nothing else."""
    return F.translate(text, "$,", "")


def price_with_fallback(price: Column, full_price_text: Column) -> Column:
    """Data-layer price, or the full-price text without '$' and ',' when the price reads as 0."""
    p = F.trim(price)
    is_zero = p.rlike(r"^[+-]?\d+$") & (p.try_cast("decimal(38,0)") == F.lit(0))
    use_text = is_zero & full_price_text.isNotNull() & (full_price_text != F.lit(""))
    return F.when(F.coalesce(use_text, F.lit(False)), strip_currency(full_price_text)).otherwise(price)


def odometer_clean(value: Column) -> Column:
    """Remove every 'kms' and ',' keeping surrounding white space; NULL for NULL or ''."""
    cleaned = F.replace(F.replace(value, F.lit("kms"), F.lit("")), F.lit(","), F.lit(""))
    return F.when(value.isNotNull() & (value != F.lit("")), cleaned)


def head_images(urls: Column) -> Column:
    """The first five image URLs; a missing list counts as empty."""
    return F.slice(F.coalesce(urls, F.array().cast("array<string>")), 1, MAX_IMAGES)


def hosted_image_columns(image_urls: Column, key: Column, image_base: str) -> list[Column]:
    """image_0..image_4: hosted names ``{base}/{key}_{i}.jpg`` for the images present."""
    k = F.coalesce(key, F.lit("None"))
    return [
        F.when(F.size(image_urls) > i, F.concat(F.lit(image_base + "/"), k, F.lit(f"_{i}.jpg"))).alias(
            f"image_{i}"
        )
        for i in range(MAX_IMAGES)
    ]


def address_json(latitude: Column, longitude: Column, city: Column, region: Column,
                 country: Column, arr1: Column) -> Column:
    """Address object text with the six keys; NULL values are written as null."""
    return F.to_json(
        F.struct(
            latitude.alias("latitude"),
            longitude.alias("longitude"),
            city.alias("city"),
            region.alias("region"),
            country.alias("country"),
            arr1.alias("arr1"),
        ),
        {"ignoreNullFields": "false"},
    )


def blank_to_null(text: Column) -> Column:
    """Without white space at either end; '' and 'N/A' become NULL."""
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(~t.isin("", "N/A"), t)


def typed_price(text: Column) -> Column:
    t = blank_to_null(text)
    return F.when(t.rlike(NUMBER_TEXT), t.try_cast("decimal(12,2)"))


def typed_whole(text: Column) -> Column:
    t = blank_to_null(text)
    return F.when(t.rlike(r"^[+-]?\d+$"), t.try_cast("int"))


def typed_year(text: Column) -> Column:
    t = blank_to_null(text)
    return F.when(t.rlike(r"^\d{4}$"), t.cast("int"))


def typed_double(text: Column) -> Column:
    t = blank_to_null(text)
    return F.when(t.rlike(NUMBER_TEXT), t.try_cast("double"))
