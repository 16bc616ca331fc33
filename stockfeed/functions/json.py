"""JSON text helpers: strict object check, and numbers as they are written."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json_object(text: Column) -> Column:
    """True when ``text`` is exactly one JSON object, optionally surrounded by white space.

    Spark's JSON readers stop after the first value. So the text is parsed as the first of two
    elements of an array, the second being a hash of the text: anything after the object then
    breaks the array or comes before the hash. Repeated keys are allowed, and size has no limit.
    """
    mark = F.hex(F.xxhash64(text))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "maxStringLen": str(2**31 - 1)}
    parts = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')), "array<string>", strict)
    # as an element of an array, so that the text is parsed once for both conditions
    whole = F.exists(F.array(parts), lambda p: (F.size(p) == 2) & (F.get(p, F.lit(1)) == mark))
    return F.coalesce(text.rlike(r"^\s*\{") & whole, F.lit(False))


# What stands before the next number (text values as a whole, and all between them), and the number.
NUMBER_PATTERN = r'\G((?:[^"\-0-9]++|"(?:[^"\\]++|\\[\s\S])*+")*+)(-?[0-9][0-9.eE+\-]*+)'


def numbers_as_text(json: Column) -> Column:
    """The same JSON with every number as a text value, which keeps its spelling when it is read.

    Read as text, the number 12.50 would come out as 12.5 and 12345678.5 as 1.23456785E7.
    """
    return F.regexp_replace(json, NUMBER_PATTERN, '$1"$2"')
