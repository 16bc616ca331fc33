"""Column helpers of listing fields, on small hand-built rows including odd ones."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from stockfeed.functions import fields as fx
from stockfeed.functions import markup
from stockfeed.functions.json import is_json_object
from stockfeed.schemas import AUDI_VEHICLE, FEATURES


def _values(df, col=0):
    """Values of one column (by position) in row order."""
    return [r[col] for r in df.collect()]


def test_first_price_or_zero(spark):
    rows = [
        ('[{"amount": 54990.5}]', "54990"),
        ('[{"amount": "12000"}, {"amount": 1}]', "12000"),
        ('[{"amount": " 7.9 "}]', "7"),
        ('[{"amount": -3.7}]', "-3"),
        ('[{"amount": 1e3}]', "1000"),
        ("[]", "0"),
        ("null", "0"),
        ('[{"amount": null}]', None),
        ('[{"amount": "call us"}]', None),
        ("[{}]", None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "p string").select(
        F.from_json("p", "array<struct<amount: string>>").alias("p")
    )
    got = _values(df.select(fx.first_price_or_zero(F.col("p"))), 0)
    assert got == [r[1] for r in rows]
    bad = _values(df.select(fx.bad_first_price(F.col("p"))), 0)
    assert bad == [False, False, False, False, False, False, False, True, True, True]


def test_joined_fuels(spark):
    rows = [
        ('[{"fuel": "Petrol"}, {"x": 1}, {"fuel": "Electric"}]', "Petrol, Electric"),
        ('[{"fuel": "Petrol"}, {"fuel": "Petrol"}]', "Petrol, Petrol"),
        ('[{"fuel": null}]', ""),
        ("[]", ""),
        (None, ""),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "f string").select(
        F.from_json("f", "array<struct<fuel: string>>").alias("f")
    )
    assert _values(df.select(fx.joined_fuels(F.col("f"))), 0) == [r[1] for r in rows]


def test_feature_value_and_vehicle_state(spark):
    feats = [
        [{"name": "Fuel Type", "featureValues": [{"value": "Diesel"}]},
         {"name": "Colour", "featureValues": [{"value": "Black"}, {"value": "Grey"}]},
         {"name": "Colour", "featureValues": [{"value": "White"}]}],
        [{"name": "Colour", "featureValues": []}],
        [],
        None,
    ]
    df = spark.createDataFrame([(json.dumps(f),) for f in feats], "f string").select(
        F.from_json("f", FEATURES).alias("f")
    )
    assert _values(df.select(fx.feature_value(F.col("f"), "Colour")), 0) == ["Black", None, None, None]
    assert _values(df.select(fx.feature_value(F.col("f"), "Fuel Type")), 0) == ["Diesel", None, None, None]

    cats = [
        ["1_New", "4_Demonstrator", "5_Certified"],
        ["5_Certified", "4_Demonstrator"],
        ["2_Used"],
        [],
        None,
    ]
    cdf = spark.createDataFrame(
        [(json.dumps(None if c is None else [{"code": x} for x in c]),) for c in cats], "c string"
    ).select(F.from_json("c", "array<struct<code: string>>").alias("c"))
    assert _values(cdf.select(fx.vehicle_state(F.col("c"))), 0) == [
        "Demonstrator", "Certified", "", "", ""
    ]


def test_title_year(spark):
    rows = [("2019 Range Rover Sport", "2019"), ("  2021 F-Pace", "2021"), ("Demo 2020 XE", ""),
            ("2019-05 XE", ""), ("", ""), ("1999", "1999")]
    df = spark.createDataFrame(rows, "t string, want string")
    assert _values(df.select(fx.title_year(F.col("t"))), 0) == [r[1] for r in rows]


def test_price_fallback_and_currency(spark):
    rows = [
        ("0", "$45,990", "45990"),
        ("0", None, "0"),
        ("0", "", "0"),
        ("00", "$1,000", "1000"),
        ("39990", "$45,990", "39990"),
        (None, "$5", None),
    ]
    df = spark.createDataFrame(rows, "p string, t string, want string")
    got = _values(df.select(fx.price_with_fallback(F.col("p"), F.col("t"))), 0)
    assert got == [r[2] for r in rows]


def test_odometer_clean(spark):
    rows = [("12,345 kms", "12345 "), ("kms", ""), ("", None), (None, None), ("800", "800")]
    df = spark.createDataFrame(rows, "v string, want string")
    assert _values(df.select(fx.odometer_clean(F.col("v"))), 0) == [r[1] for r in rows]


def test_head_images_and_hosted_names(spark):
    rows = [(["a", "b", "c", "d", "e", "f", "g"], "V1"), ([], "V2"), (None, None), (["x"], None)]
    df = spark.createDataFrame(rows, "u array<string>, k string")
    heads = df.select(fx.head_images(F.col("u")).alias("h"), "k")
    out = heads.select(
        "h", *fx.hosted_image_columns(F.col("h"), F.col("k"), "https://img.example/audi")
    ).collect()
    assert out[0]["h"] == ["a", "b", "c", "d", "e"]
    assert [out[0][f"image_{i}"] for i in range(5)] == [
        f"https://img.example/audi/V1_{i}.jpg" for i in range(5)
    ]
    assert out[1]["h"] == [] and out[1]["image_0"] is None
    assert out[2]["h"] == []
    # a missing key is written as the text None, as the stored names are built from it
    assert out[3]["image_0"] == "https://img.example/audi/None_0.jpg" and out[3]["image_1"] is None


def test_address_json_keeps_nulls(spark):
    df = spark.createDataFrame([("-33.8", None, "Sydney")], "lat string, lon string, city string")
    text = df.select(
        fx.address_json(F.col("lat"), F.col("lon"), F.col("city"), F.lit(""), F.lit("Australia"),
                        F.lit(None).cast("string"))
    ).first()[0]
    assert json.loads(text) == {
        "latitude": "-33.8", "longitude": None, "city": "Sydney", "region": "", "country": "Australia",
        "arr1": None,
    }


def test_is_json_object(spark):
    rows = [('{"a": 1}', True), ('  {"a": [1, 2]}\n', True), ('{"a": 1} trailing', False),
            ('{"a": 1', False), ("[1]", False), ("", False), (None, False), ("{'a': 1}", False),
            ('{"a": 1}{"b": 2}', False)]
    df = spark.createDataFrame(rows, "t string, want boolean")
    assert _values(df.select(is_json_object(F.col("t"))), 0) == [r[1] for r in rows]


def test_script_helpers(spark):
    html = (
        "<html><script>var a = 1;</script><SCRIPT type='x'>"
        "ddDataLayer.push({\"id\": \"7\"}); f(){ return {b: 2}; }</SCRIPT>"
        "<script>Odometer: 1234 km Rego: ABC123 more</script><script>Odometer: </script>"
    )
    df = spark.createDataFrame([(html,)], "h string")
    scripts = markup.script_texts(F.col("h"))
    r = df.select(
        markup.nth_script(F.col("h"), 2).alias("s2"),
        markup.nth_script(F.col("h"), 9).alias("s9"),
        markup.odometer(scripts).alias("odo"),
        markup.rego(scripts).alias("rego"),
    ).first()
    assert r["s2"].startswith("ddDataLayer.push(")
    assert r["s9"] is None
    assert r["odo"] == "1234"
    assert r["rego"] == "ABC123"
    payload = df.select(markup.datalayer_payload(markup.nth_script(F.col("h"), 2))).first()[0]
    # greedy to the last '}' of the script, so the trailing function is part of the payload
    assert payload == '{"id": "7"}); f(){ return {b: 2}; }'
    none = spark.createDataFrame([("<script>x</script>",)], "h string")
    r2 = none.select(markup.odometer(markup.script_texts(F.col("h")))).first()[0]
    assert r2 == "N/A"


def test_audi_vehicle_schema_reads_numbers_as_text(spark):
    body = json.dumps({"modelYear": 2021, "used": {"mileage": 12.50}, "decodedCarId": "A1"})
    df = spark.createDataFrame([(body,)], "b string").select(F.from_json("b", AUDI_VEHICLE).alias("v"))
    r = df.select("v.modelYear", "v.used.mileage", "v.decodedCarId").first()
    assert tuple(r) == ("2021", "12.5", "A1")
