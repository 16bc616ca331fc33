"""Which fields the JSON sources send, to notice when one changes its format."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockfeed.functions.json import is_json_object
from stockfeed.sources.captures import read_json_captures, read_run_captures

#: Fields that a task counts before it passes the counts on.
MOST_FIELDS = 100_000

_KEYS = ["source", "kind", "path", "type"]
_COUNTS = "source string, kind string, path string, type string, values long, captures long, first_seen timestamp, last_seen timestamp"
_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", float: "number", type(None): "null"}


def json_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """source, kind, path, type, values, captures, first_seen, last_seen of every field ever sent."""
    columns = ["source", "kind", "body", "fetched_at"]
    runs = read_run_captures(spark, data_dir).withColumn("kind", F.lit("list"))
    return field_census(read_json_captures(spark, data_dir).select(*columns).unionByName(runs.select(*columns)))


def field_census(captures: DataFrame) -> DataFrame:
    """Fields of the bodies that are one JSON object, by source, kind, path and type.

    A path joins the keys from the root with '.', and '[]' stands for any element of a list. A key
    repeated within an object counts once, with its last value. Each task counts the fields of the
    bodies it reads, so only counts are shuffled.
    """
    bodies = captures.filter(is_json_object(F.col("body"))).select("source", "kind", "body", "fetched_at")
    return bodies.mapInArrow(_count_fields, _COUNTS).groupBy(*_KEYS).agg(
        F.sum("values").alias("values"), F.sum("captures").alias("captures"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
    )


def fields_of(body: str) -> dict[tuple[str, str], int]:
    """How many values the object holds for every path and type."""
    # numbers of any length become floats: only their type matters
    found: dict[tuple[str, str], int] = {}
    open_values = [("", json.loads(body, strict=False, parse_int=float))]
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, dict):
            inner = [(f"{path}.{key}" if path else key, v) for key, v in value.items()]
        elif isinstance(value, list):
            inner = [(f"{path}[]", v) for v in value]
        else:
            continue
        for place, v in inner:
            field = place, _TYPES[type(v)]
            found[field] = found.get(field, 0) + 1
        open_values += inner
    return found


def _count_fields(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[tuple, list] = {}
    for batch in batches:
        times = batch.column("fetched_at")
        for source, kind, body, at in zip(*(batch.column(c) for c in ("source", "kind", "body")), times.cast(pa.int64())):
            at = at.as_py()
            for field, n in fields_of(body.as_py()).items():
                count = counts.setdefault((source.as_py(), kind.as_py(), *field), [0, 0, None, None])
                count[0] += n
                count[1] += 1
                if at is not None:
                    count[2] = at if count[2] is None else min(at, count[2])
                    count[3] = at if count[3] is None else max(at, count[3])
            if len(counts) >= MOST_FIELDS:
                yield _batch(counts, times.type)
                counts = {}
    if counts:
        yield _batch(counts, times.type)


def _batch(counts: dict[tuple, list], time: pa.DataType) -> pa.RecordBatch:
    # half a surrogate pair, which JSON can escape, has no UTF-8 form
    keys = [[k and k.encode("utf-8", "replace").decode() for k in column] for column in zip(*counts)]
    figures = [pa.array(column, pa.int64()) for column in zip(*counts.values())]
    arrays = [*(pa.array(column, pa.string()) for column in keys), *figures[:2], *(f.cast(time) for f in figures[2:])]
    return pa.RecordBatch.from_arrays(arrays, [*_KEYS, "values", "captures", "first_seen", "last_seen"])
