"""Markup helpers that need no DOM: script texts, JSON-LD blocks and data-layer calls.

These stay JVM-side (Java regex) so that they run inside whole-stage codegen; only element
rules that depend on the tree shape go through the Python page parser.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Complete script elements: opening tag '<script' with any attributes, raw text up to the
# next '</script>'. A truncated last script has no closing tag and is not counted.
SCRIPT_PATTERN = r"(?is)<script[^>]*>(.*?)</script>"

# First script whose type attribute is application/ld+json (name and value case-insensitive).
JSONLD_PATTERN = (
    r"(?is)<script\b[^>]*?\stype\s*=\s*(?:\"application/ld\+json\"|'application/ld\+json')"
    r"[^>]*>(.*?)</script>"
)

# Argument of the data-layer push call: from the first call to the last '}' of the script.
DATALAYER_PATTERN = r"(?s)ddDataLayer.push\((.*\})"

ODOMETER_PATTERN = r"(?U)Odometer: (\d*)"
REGO_PATTERN = r"(?U)Rego: (\w*) "


def script_texts(html: Column) -> Column:
    """Raw texts of the complete script elements of a page, in document order."""
    return F.regexp_extract_all(html, F.lit(SCRIPT_PATTERN), 1)


def nth_script(html: Column, n: int | Column) -> Column:
    """Text of the n-th (1-based) complete script element; NULL when there are fewer."""
    idx = (n if isinstance(n, Column) else F.lit(n)) - 1
    return F.get(script_texts(html), idx)


def jsonld_block(html: Column) -> Column:
    """Text of the first JSON-LD script; NULL when the page has none."""
    return F.when(html.rlike(JSONLD_PATTERN), F.regexp_extract(html, JSONLD_PATTERN, 1))


def datalayer_payload(script: Column) -> Column:
    """Object text passed to the data-layer push call; NULL without a call or a later '}'."""
    return F.when(script.rlike(DATALAYER_PATTERN), F.regexp_extract(script, DATALAYER_PATTERN, 1))


def first_script_match(scripts: Column, marker: str, pattern: str) -> Column:
    """Group 1 of the first match of ``pattern`` over the scripts containing ``marker``.

    'N/A' when no such script has a match; '' when the match has an empty group.
    """
    hits = F.filter(scripts, lambda s: s.contains(marker) & s.rlike(pattern))
    first = F.get(hits, 0)
    return F.when(first.isNotNull(), F.regexp_extract(first, pattern, 1)).otherwise(F.lit("N/A"))


def odometer(scripts: Column) -> Column:
    return first_script_match(scripts, "Odometer:", ODOMETER_PATTERN)


def rego(scripts: Column) -> Column:
    return first_script_match(scripts, "Rego:", REGO_PATTERN)

