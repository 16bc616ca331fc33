"""One run over captured inputs: the shared derived frames of every job and report.

A run has two layers. The *parsed layer* turns every capture into slim rows exactly once:
a JSON capture index with its validation reason, audi and mercedes list records, mercedes
detail rows, and HTML page facts. The *derived layer* (one capture per URL, mappings, joins,
listings, quarantine) reads only the parsed layer. Batch jobs build the parsed layer from
the raw tables; the streaming job appends it micro-batch by micro-batch and derives the same
frames from the stored state, so batch and stream share one definition of every output.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockfeed.functions.json import is_json_object
from stockfeed.operators import dealers as dl
from stockfeed.operators import html_sources as hs
from stockfeed.operators import json_sources as js
from stockfeed.operators import links as lk
from stockfeed.operators import pages as pg
from stockfeed.schemas import FEED_COLUMNS
from stockfeed.session import cut_lineage
from stockfeed.sources.captures import (
    read_allowed_domains,
    read_dealer_rows,
    read_html_captures,
    read_json_captures,
)

SOURCES = ("audi", "mercedes", "jaguar", "landrover", "bmw", "autosports")
HTML_SOURCES = ("jaguar", "landrover", "bmw", "autosports")
JSON_SOURCES = ("audi", "mercedes")

LISTING_COLUMNS = FEED_COLUMNS + ["image_urls"]
# Internal keys every listing row carries: where it came from and how to name it in quarantine.
LISTING_KEYS = ["source", "capture_id", "pos", "seed_id"]

# The UTC day on which a capture was fetched, in any session time zone.
UTC_DAY = "date_from_unix_date(cast(floor(unix_micros(fetched_at) / 86400000000) as int))"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def json_validation_reason(source, kind, body):
    """First failing check of a JSON capture: empty, not one object, or no record array."""
    env = (
        F.when(
            (source == "audi") & (kind == "list"),
            F.json_array_length(F.get_json_object(body, "$.vehicleBasic")).isNotNull(),
        )
        .when(
            (source == "mercedes") & (kind == "list"),
            F.json_array_length(F.get_json_object(body, "$.products")).isNotNull(),
        )
        .otherwise(F.lit(True))
    )
    blank = body.isNull() | ~body.rlike(r"\S")
    return (
        F.when(blank, F.lit("empty_body"))
        .when(~is_json_object(body), F.lit("unparsable_json"))
        .when(~F.coalesce(env, F.lit(False)), F.lit("missing_envelope"))
    )


def parse_json_captures(json_captures: DataFrame) -> dict[str, DataFrame]:
    """Parsed layer of JSON captures: index, audi/mercedes list records, mercedes details."""
    index = json_captures.select(
        "capture_id", "source", "kind", "url", "seed_id", "fetched_at", "landed_at",
        json_validation_reason(F.col("source"), F.col("kind"), F.col("body")).alias("reason"),
    )
    return {
        "json_index": index,
        "audi_parsed": js.audi_records(json_captures, kept=False),
        "mercedes_parsed": js.mercedes_records(json_captures, kept=False),
        "mercedes_details": js.mercedes_detail_rows(json_captures),
    }


def parse_html_captures(html_captures: DataFrame, rules=None) -> dict[str, DataFrame]:
    """Parsed layer of HTML captures: one slim page-facts row per captured row.

    ``rules`` default to the feed rules; the element and link reports ask for all rules.
    """
    return {"facts": pg.page_facts(html_captures, rules)}


class CaptureRun:
    """Inputs of one run and the frames derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str | None = None, *,
                 parsed: dict[str, DataFrame] | None = None,
                 dealer_rows: DataFrame | None = None, domains: DataFrame | None = None,
                 all_rules: bool = False, sources: tuple[str, ...] | None = None,
                 kinds: tuple[str, ...] | None = None, by_day: bool = False):
        """``sources`` and ``kinds`` limit the captures before anything is parsed.

        With ``by_day`` the run is one run for each UTC day of ``fetched_at``, all in one pass: no capture, link or
        pair reaches into another day, and listings and quarantine have the day in ``run_day``.
        """
        self.spark = spark
        self._written: set[str] = set()
        self.within = {"run_day": F.expr(UTC_DAY)} if by_day else {}
        self.page_rules = pg.PAGE_RULES if all_rules else None
        self.data_dir = data_dir
        self._parsed = dict(parsed or {})
        self._json = None if parsed is not None else read_json_captures(spark, data_dir)
        self._html = None if parsed is not None else read_html_captures(spark, data_dir)
        for column, wanted in (("source", sources), ("kind", kinds)):
            if wanted and parsed is None:
                self._json = self._json.filter(F.col(column).isin(*wanted))
                self._html = self._html.filter(F.col(column).isin(*wanted))
        self.dealer_rows = dealer_rows if dealer_rows is not None else read_dealer_rows(spark, data_dir)
        self.domains = domains if domains is not None else read_allowed_domains(spark, data_dir)

    def _part(self, name: str) -> DataFrame:
        if name not in self._parsed:
            if name == "facts":
                self._parsed.update(parse_html_captures(self._html, self.page_rules))
            else:
                self._parsed.update(parse_json_captures(self._json))
        return self._parsed[name].withColumns(self.within)

    @property
    def json_index(self) -> DataFrame:
        return self._part("json_index")

    @property
    def audi_parsed(self) -> DataFrame:
        return self._part("audi_parsed")

    @property
    def mercedes_parsed(self) -> DataFrame:
        return self._part("mercedes_parsed")

    @property
    def mercedes_details(self) -> DataFrame:
        return self._part("mercedes_details")

    @property
    def facts(self) -> DataFrame:
        return self._part("facts")

    @classmethod
    def from_parsed(cls, spark: SparkSession, parsed: dict[str, DataFrame], dealer_rows: DataFrame,
                    domains: DataFrame) -> CaptureRun:
        return cls(spark, parsed=parsed, dealer_rows=dealer_rows, domains=domains)

    @property
    def json(self) -> DataFrame:
        """Raw JSON captures (batch runs only)."""
        return self._json

    @property
    def html(self) -> DataFrame:
        """Raw HTML captures (batch runs only)."""
        return self._html

    # ------------------------------------------------------------------ one capture per URL
    @cached_property
    def kept_json_ids(self) -> DataFrame:
        """Capture ids of JSON captures kept by the one-capture-per-URL rule (slim)."""
        w = self.json_index.groupBy("url", *self.within).agg(F.min(F.struct("fetched_at", "capture_id")).alias("w"))
        return w.select(F.col("w.capture_id").alias("capture_id"))

    @cached_property
    def kept(self) -> DataFrame:
        """Page facts of the captures kept by the one-capture-per-URL rule.

        Branches that read different columns each parse the pages again; jobs with several of them call
        :meth:`write_kept` first, those with several actions :meth:`materialize`.
        """
        return pg.kept_pages(self.facts, *self.within)

    def write_kept(self) -> CaptureRun:
        """Parse the pages once and write those kept, for all branches of a report to read."""
        self.kept = cut_lineage(self.kept, "kept-pages")
        return self

    @cached_property
    def kept_lists(self) -> DataFrame:
        """The list pages in :attr:`kept`; no other page is parsed."""
        lists = pg.kept_pages(pg.page_facts(self._html.filter("kind = 'list'"), self.page_rules))
        return lists.join(self.kept_keys.select("capture_id"), "capture_id", "left_semi")

    @cached_property
    def kept_keys(self) -> DataFrame:
        """Keys of the pages in :attr:`kept`, from the key columns alone: no markup is read or parsed."""
        return pg.kept_pages(self._html.select(*pg.FACT_KEYS))

    @cached_property
    def distinct(self) -> DataFrame:
        """Page facts, one row per distinct capture id."""
        return pg.distinct_pages(self.facts)

    @cached_property
    def distinct_scripts(self) -> DataFrame:
        """Script values of the pages, one row per distinct capture id, without an element parse."""
        return pg.distinct_pages(pg.page_scripts(self._html))

    def materialize(self, html: bool = True, json: bool = True, sources=JSON_SOURCES) -> None:
        """Cut lineage after the single parse of each input, so every later branch (feeds,
        manifest, quarantine, reports) reads slim parsed rows instead of re-parsing."""
        wanted = ["facts"] if html else []
        if json:
            wanted.append("json_index")
            wanted += ["audi_parsed"] if "audi" in sources else []
            wanted += ["mercedes_parsed", "mercedes_details"] if "mercedes" in sources else []
        for name in wanted:
            if name not in self._written:
                self._parsed[name] = cut_lineage(self._part(name).drop(*self.within), name)
                self._written.add(name)

    def fetched_before(self, time: Column) -> CaptureRun:
        """The run as it was when only captures fetched before ``time`` existed, on the parsed layer of this one."""
        self.materialize()
        parsed = {name: self._parsed[name].filter(F.col("fetched_at") < time) for name in self._written}
        earlier = CaptureRun.from_parsed(self.spark, parsed, self.dealer_rows, self.domains)
        earlier.within, earlier._written = self.within, set(parsed)
        return earlier

    # ------------------------------------------------------------------ dealers
    @cached_property
    def dealers_last(self) -> DataFrame:
        return dl.dealer_last_wins(self.dealer_rows)

    @cached_property
    def seed_plan(self) -> DataFrame:
        return dl.seed_request_plan(self.dealer_rows)

    # ------------------------------------------------------------------ JSON records
    @cached_property
    def audi_records(self) -> DataFrame:
        """Audi elements of kept, parsable list pages, with reasons."""
        return self.audi_parsed.join(self.kept_json_ids, "capture_id", "left_semi")

    @cached_property
    def mercedes_records(self) -> DataFrame:
        return self.mercedes_parsed.join(self.kept_json_ids, "capture_id", "left_semi")

    @cached_property
    def mercedes_list(self) -> DataFrame:
        return js.mercedes_list_map(self.mercedes_records, *self.within)

    @cached_property
    def mercedes_enriched(self) -> DataFrame:
        """Dealer-enriched mercedes list records (before the detail join)."""
        return js.enrich_with_dealers(self.mercedes_list, js.mercedes_dealers(self.dealers_last))

    @cached_property
    def mercedes_first_details(self) -> DataFrame:
        return js.first_details(self.mercedes_details, *self.within)

    @cached_property
    def mercedes_joined(self) -> DataFrame:
        return js.list_detail_join(self.mercedes_list, self.mercedes_details, *self.within)

    @cached_property
    def mercedes_listings(self) -> DataFrame:
        return js.enrich_with_dealers(self.mercedes_joined, js.mercedes_dealers(self.dealers_last))

    # ------------------------------------------------------------------ HTML records
    def detail_map(self, sources: str | tuple[str, ...], pages: DataFrame | None = None) -> DataFrame:
        """Listing records of the detail pages of one or several HTML sources, in one pass: the kept
        pages, or the given page facts (for example every distinct capture)."""
        wanted = (sources,) if isinstance(sources, str) else sources
        kept = (self.kept if pages is None else pages).filter(F.col("source").isin(*wanted))
        return hs.detail_records(kept, self.seed_plan)

    @cached_property
    def detail_links(self) -> DataFrame:
        return lk.detail_links(self.kept, *self.within)

    def linked(self, recs: DataFrame) -> DataFrame:
        """Records whose page URL is a detail link of a kept list page of the same seed."""
        links = self.detail_links.select("source", "seed_id", F.col("link").alias("url"), *self.within).distinct()
        return recs.withColumns(self.within).join(links, ["source", "seed_id", "url", *self.within], "left_semi")

    # ------------------------------------------------------------------ listings
    def listings(self, source: str | tuple[str, ...], linked_only: bool = True) -> DataFrame:
        """Listing rows of a source, or of several HTML sources, with keys: source, capture_id, pos, seed_id (run_day) + 31 columns."""
        if source == "audi":
            df = self.audi_records.filter(F.size("reasons") == 0)
        elif source == "mercedes":
            df = self.mercedes_listings.withColumn("source", F.lit("mercedes")).withColumn(
                "seed_id", F.lit(None).cast("string")
            )
        else:
            df = self.detail_map(source)
            if linked_only:
                df = self.linked(df)
            df = df.withColumn("pos", F.lit(None).cast("int"))
        return df.withColumns(self.within).select(*LISTING_KEYS, *self.within, *LISTING_COLUMNS)

    def all_listings(self, sources=SOURCES, linked_only: bool = True) -> DataFrame:
        """Listing rows of the sources, with and without a dealer name."""
        parts: list = [s for s in sources if s in JSON_SOURCES]
        if of_pages := tuple(s for s in sources if s in HTML_SOURCES):
            parts.append(of_pages)
        return _union([self.listings(part, linked_only) for part in parts])

    def listing_union(self) -> DataFrame:
        """All six sources in one record type; HTML sources over all kept detail pages."""
        return self.all_listings(linked_only=False)

    def feed_listings(self, sources=SOURCES) -> DataFrame:
        """Rows the feeds export: linked listings with a dealer name."""
        return self.all_listings(sources).filter(F.col("dealer_name").isNotNull())

    def no_dealer_rows(self, sources=SOURCES) -> DataFrame:
        return self.all_listings(sources).filter(F.col("dealer_name").isNull())

    # ------------------------------------------------------------------ quality
    def capture_validation(self) -> DataFrame:
        """Captures that cannot be read, with the first failing check as the reason."""
        jv = self.json_index.select(
            F.lit("json_captures").alias("table"), "source", "kind", "url", "reason", "capture_id", *self.within
        )
        detail = F.col("kind") == "detail"
        missing_script = (
            (F.col("source").isin(*pg.JLR) & detail & ~F.col("jsonld_ok"))
            | (F.col("source").isin("bmw", "autosports") & detail & ~F.col("datalayer_ok"))
            | ((F.col("source") == "bmw") & detail & ~F.col("dealer_ok"))
        )
        hreason = (
            F.when(F.col("empty"), F.lit("empty_body"))
            .when(F.col("truncated"), F.lit("truncated_html"))
            .when(missing_script, F.lit("missing_script"))
        )
        if self._html is None or "facts" in self._written:
            checks = self.distinct
        else:
            checks = pg.distinct_pages(pg.page_checks(self._html)).withColumns(self.within)
        hv = checks.select(
            F.lit("html_captures").alias("table"), "source", "kind", "url",
            hreason.alias("reason"), "capture_id", *self.within,
        )
        return jv.unionByName(hv).filter(F.col("reason").isNotNull())

    def audi_record_quarantine(self) -> DataFrame:
        return self.audi_records.filter(F.size("reasons") > 0).select(
            "capture_id", "pos", "vehicle_id", "reasons", *self.within
        )

    def mercedes_record_quarantine(self) -> DataFrame:
        return self.mercedes_records.filter(F.size("reasons") > 0).select(
            "capture_id", "pos", "vehicle_id", "reasons", *self.within
        )

    def quarantine_all(self, sources=SOURCES, no_dealer: DataFrame | None = None) -> DataFrame:
        """Every quarantined page and record of a run: level, source, ids and reasons."""
        pages = self.capture_validation().filter(F.col("source").isin(*sources)).select(
            F.lit("page").alias("level"), "source", "capture_id",
            F.lit(None).cast("int").alias("pos"), F.array("reason").alias("reasons"), *self.within,
        )
        parts = [pages]
        if "audi" in sources:
            parts.append(self.audi_record_quarantine().select(
                F.lit("record").alias("level"), F.lit("audi").alias("source"), "capture_id", "pos", "reasons",
                *self.within))
        if "mercedes" in sources:
            parts.append(self.mercedes_record_quarantine().select(
                F.lit("record").alias("level"), F.lit("mercedes").alias("source"), "capture_id", "pos", "reasons",
                *self.within))
        nd = self.no_dealer_rows(sources) if no_dealer is None else no_dealer
        parts.append(nd.select(
            F.lit("record").alias("level"), "source", "capture_id", "pos",
            F.array(F.lit("no_dealer")).alias("reasons"), *self.within))
        q = _union(parts)
        return q.groupBy("level", "capture_id", "pos", *self.within).agg(
            F.first("source").alias("source"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("reasons")))).alias("reasons"),
        ).select("level", "source", "capture_id", "pos", "reasons", *self.within)
