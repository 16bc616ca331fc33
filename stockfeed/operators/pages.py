"""Captured HTML pages to slim page facts, parsed once per page.

A page's facts are its keys, the regex-derived script values (JSON-LD block, 2nd and 7th
script, odometer and registration texts) and the element matches of its source's rules.
All per-source mappings, link extraction and reports read these facts; the markup itself is
read once by the scan and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockfeed.functions import markup
from stockfeed.functions.json import is_json_object, numbers_as_text
from stockfeed.operators.elements import Rule, Step, extract_elements, rule_matches

JLR = ("jaguar", "landrover")
HTML_SOURCES = ("jaguar", "landrover", "bmw", "autosports")
LIST = ("list",)
DETAIL = ("detail",)

# Element rules of the six page layouts. Each is (rule name, path, what to emit).
PAGE_RULES: list[Rule] = [
    # every element carrying an href, any tag
    Rule("href", (Step(),), attr="href"),
    # vehicle detail links of list pages
    Rule("detail_link", (Step("span"), Step("a", cls="item-name-desc")), attr="href", sources=JLR, kinds=LIST),
    Rule("detail_link", (Step("div", cls="car-padding"), Step("h2"), Step("a")), attr="href",
         sources=("bmw",), kinds=LIST),
    Rule("detail_link", (Step("div", cls="stockLeft"), Step("a")), attr="href",
         sources=("autosports",), kinds=LIST),
    # next-page links of list pages
    Rule("next_link", (Step("li", cls="pagination-alt"), Step("a")), attr="href", sources=JLR, kinds=LIST),
    Rule("next_link", (Step("div", cls="pagination"), Step("li"), Step("a")), attr="href",
         text_contains="Next Page", sources=("bmw",), kinds=LIST),
    Rule("next_link", (Step("a"),), attr="href", text_contains="Next", sources=("autosports",), kinds=LIST),
    # image galleries of detail pages
    Rule("gallery", (Step("div", cls="slide-gallery"), Step("div"), Step("a", first_of_tag=True)),
         attr="href", sources=JLR, kinds=DETAIL),
    Rule("gallery", (Step("div", cls="sd-gallery-thumb"), Step("div", cls="embla__slide__inner"), Step("img")),
         attr="src", sources=("bmw",), kinds=DETAIL),
    Rule("gallery", (Step("div", cls="stockItemGallery"), Step("a")), attr="href",
         sources=("autosports",), kinds=DETAIL),
    # dealer comment text nodes (jaguar, landrover)
    Rule("comment", (Step("div", id="comments-tab"), Step("div", has_class="normal-text-meta", child=False)),
         own_texts=True, sources=JLR, kinds=DETAIL),
    # labelled spec items, comment paragraphs and full-price heading (autosports)
    Rule("spec_item", (Step("li"),), text=True, sources=("autosports",), kinds=DETAIL),
    Rule("spec_info", (Step("li"), Step("span", cls="info")), text=True, sources=("autosports",), kinds=DETAIL),
    Rule("stock_comment", (Step("div", cls="stockItemComment"), Step("p")), own_texts=True,
         sources=("autosports",), kinds=DETAIL),
    Rule("full_price", (Step("h4", cls="fullPrice"),), own_texts=True, sources=("autosports",), kinds=DETAIL),
]

# The rules the feeds need: all but the every-href rule, whose matches (most of all matches on
# a page) only the element and link reports read.
FEED_RULES: list[Rule] = [r for r in PAGE_RULES if r.name != "href"]

# The rules that listings of detail pages need when it doesn't matter which list page links to them.
LISTING_RULES: list[Rule] = [r for r in FEED_RULES if r.kinds == DETAIL]

FACT_KEYS = ("capture_id", "source", "kind", "url", "seed_id", "fetched_at", "landed_at")


def page_checks(html_captures: DataFrame) -> DataFrame:
    """One row per captured page row: keys and the readability checks, from regexes only.

    The same flags as :func:`page_facts` without running the element parser, for
    validation and reports that never look at elements.
    """
    payload = markup.datalayer_payload(F.get("scripts", F.lit(1)))
    return html_captures.withColumn("scripts", markup.script_texts(F.col("html"))).select(
        *FACT_KEYS,
        *_page_flags(),
        is_json_object(markup.jsonld_block(F.col("html"))).alias("jsonld_ok"),
        is_json_object(payload).alias("datalayer_ok"),
        is_json_object(F.trim(F.get("scripts", F.lit(6)))).alias("dealer_ok"),
    )


def page_scripts(html_captures: DataFrame) -> DataFrame:
    """Keys and script values of each captured page row, from regexes only."""
    return _script_checks(_script_texts(html_captures))


def page_facts(html_captures: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """One slim row per captured page row (copies included): keys, script values, matches.

    ``rules`` defaults to :data:`FEED_RULES`; pass :data:`PAGE_RULES` for every href as well.
    """
    keep = FACT_KEYS + ("truncated", "empty", "jsonld", "script2", "script7", "odometer", "rego")
    pre = _script_texts(html_captures, "html")
    return _script_checks(extract_elements(pre, FEED_RULES if rules is None else rules, keep=keep))


def _script_texts(html_captures: DataFrame, *more: str) -> DataFrame:
    # the scripts are a column of their own, so that a page is searched for them once
    return html_captures.withColumn("scripts", markup.script_texts(F.col("html"))).select(
        *FACT_KEYS,
        *more,
        *_page_flags(),
        markup.jsonld_block(F.col("html")).alias("jsonld"),
        F.get("scripts", F.lit(1)).alias("script2"),
        F.get("scripts", F.lit(6)).alias("script7"),
        markup.odometer(F.col("scripts")).alias("odometer"),
        markup.rego(F.col("scripts")).alias("rego"),
    )


def _page_flags() -> tuple[Column, Column]:
    """Whether a page lacks its end tag, and whether it has nothing but white space."""
    html = F.col("html")
    ends = html.contains("</html>") | F.lower(html).contains("</html>")  # few pages need the second look
    return (~ends).alias("truncated"), (html.isNull() | ~html.rlike(r"\S")).alias("empty")


def _script_checks(facts: DataFrame) -> DataFrame:
    dealer_text = F.trim(F.col("script7"))
    return facts.withColumn("datalayer", markup.datalayer_payload(F.col("script2"))).select(
        *facts.columns,
        is_json_object(F.col("jsonld")).alias("jsonld_ok"),
        "datalayer",
        is_json_object(F.col("datalayer")).alias("datalayer_ok"),
        is_json_object(dealer_text).alias("dealer_ok"),
    )


def distinct_pages(facts: DataFrame) -> DataFrame:
    """One row per distinct capture id (repeated deliveries are identical copies)."""
    return facts.dropDuplicates(["capture_id"])


def kept_pages(facts: DataFrame, *within: str) -> DataFrame:
    """One row per URL (and value of the columns ``within``): the earliest fetch, ties to the lowest capture id.

    A single shuffle of the slim facts grouped by url; no separate winner table is joined.
    """
    keys = ["url", *within]
    return facts.groupBy(*keys).agg(
        F.min_by(F.struct(*(c for c in facts.columns if c not in keys)), F.struct("fetched_at", "capture_id")).alias("r")
    ).select(*keys, "r.*")


# --------------------------------------------------------------------------- lookups


def own_text_of_first(matches: Column, rule: str) -> Column:
    """First direct text node of the first match of a rule; NULL when that match has none."""
    return F.get(F.get(rule_matches(matches, rule), 0)["texts"], 0)


def first_own_text(matches: Column, rule: str) -> Column:
    """First direct text node over all matches of a rule, in document order."""
    return F.get(F.flatten(F.transform(rule_matches(matches, rule), lambda m: m["texts"])), 0)


def label_value(matches: Column, label: Column | str) -> Column:
    """Text of the span.info child of the first li whose whole text contains ``label``."""
    lab = F.lit(label) if isinstance(label, str) else label
    li = F.get(
        F.filter(matches, lambda m: (m["rule"] == F.lit("spec_item")) & m["text"].contains(lab)), 0
    )
    span = F.get(
        F.filter(matches, lambda m: (m["rule"] == F.lit("spec_info")) & (m["parent"] == li["eid"])), 0
    )
    return F.when(span["text"] != F.lit(""), span["text"])


def gallery_urls(matches: Column) -> Column:
    return F.transform(rule_matches(matches, "gallery"), lambda m: m["attr"])


def comment_texts(matches: Column) -> Column:
    return F.flatten(F.transform(rule_matches(matches, "comment"), lambda m: m["texts"]))


def datalayer_fields(payload: Column) -> Column:
    return F.from_json(numbers_as_text(payload), "map<string, string>")
