"""Links of captured pages: hrefs, resolution, detail and next-page links, crawl frontier."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockfeed.functions.urls import host_allowed, resolve_url, url_host
from stockfeed.operators.elements import rule_matches
from stockfeed.session import broadcast_if_small, cut_lineage

JLR = ("jaguar", "landrover")


def _explode_rule(facts: DataFrame, rule: str, *more: str) -> DataFrame:
    return facts.select(
        "capture_id", "source", "kind", "url", "seed_id", *more,
        F.explode(rule_matches(F.col("matches"), rule)).alias("m"),
    ).select(
        "capture_id", "source", "kind", "url", "seed_id", *more,
        F.col("m.attr").alias("href"), F.col("m.pos").alias("pos"),
    )


def all_hrefs(facts: DataFrame) -> DataFrame:
    """Every href attribute value of every page, in document order (pos 1-based)."""
    return _explode_rule(facts, "href")


def resolve_links(facts: DataFrame) -> DataFrame:
    """Every href resolved against the URL of its page."""
    h = all_hrefs(facts)
    return h.select(
        "capture_id", "source", "pos", F.col("url").alias("base"), "href",
        resolve_url(F.col("url"), F.col("href")).alias("link"),
    )


def detail_links(list_facts: DataFrame, *more: str) -> DataFrame:
    """Vehicle detail links of list pages by their source's rule, resolved, seed and the columns ``more`` carried."""
    d = _explode_rule(list_facts.filter(F.col("kind") == "list"), "detail_link", *more)
    return d.select(
        "source", F.col("url").alias("page_url"), "seed_id", "href",
        resolve_url(F.col("url"), F.col("href")).alias("link"), "capture_id", "pos", *more,
    )


def next_page_links(list_facts: DataFrame) -> DataFrame:
    """Next-page links of list pages; a bmw or autosports page without one points to itself."""
    lists = list_facts.filter(F.col("kind") == "list")
    nexts = F.transform(
        rule_matches(F.col("matches"), "next_link"),
        lambda m: F.struct(m["attr"].alias("attr"), m["pos"].alias("pos")),
    )
    none = F.array(F.struct(F.lit(None).cast("string").alias("attr"), F.lit(1).cast("int").alias("pos")))
    first_only = ~F.col("source").isin(*JLR)
    chosen = F.when(
        first_only, F.when(F.size(nexts) > 0, F.slice(nexts, 1, 1)).otherwise(none)
    ).otherwise(nexts)
    rows = lists.select("source", "url", "seed_id", "capture_id", F.explode(chosen).alias("m"))
    return rows.select(
        "source",
        F.col("url").alias("page_url"),
        "seed_id",
        F.col("m.attr").alias("href"),
        F.coalesce(resolve_url(F.col("url"), F.col("m.attr")), F.col("url")).alias("next_url"),
        "capture_id",
        F.col("m.pos").alias("pos"),
    )


def allowed_links(links: DataFrame, allowed_domains: DataFrame, link_col: str = "link") -> DataFrame:
    """Rows whose link host is an allowed domain of the row's source or a subdomain of one.

    The allow-list is tiny and fixed; it is broadcast after a size check and matched with
    a range-free predicate per source.
    """
    dom = allowed_domains.select(F.col("source").alias("_a_source"), F.lower("domain").alias("_a_domain"))
    with_host = links.withColumn("host", url_host(F.col(link_col)))
    ok = with_host.join(
        broadcast_if_small(dom),
        (F.col("source") == F.col("_a_source")) & host_allowed(F.col("host"), F.col("_a_domain")),
        "left_semi",
    )
    return ok


def offsite_filter(resolved: DataFrame, allowed_domains: DataFrame) -> DataFrame:
    return allowed_links(resolved, allowed_domains).select("source", "link", "host", "capture_id", "pos")


def vehicles_per_page(list_facts: DataFrame) -> DataFrame:
    """Detail links per list page (repeats counted) and distinct resolved links; 0 for none."""
    lists = list_facts.filter(F.col("kind") == "list")
    links = F.transform(rule_matches(F.col("matches"), "detail_link"), lambda m: resolve_url(F.col("url"), m["attr"]))
    return lists.select(
        "source", "url", "seed_id", "capture_id",
        F.size(links).cast("bigint").alias("links"),
        F.size(F.array_distinct(links)).cast("bigint").alias("distinct_links"),
    )


def crawl_candidates(kept_facts: DataFrame, allowed_domains: DataFrame) -> DataFrame:
    """On-site detail and next-page links of kept list pages: (source, seed_id, page, url, kind)."""
    d = detail_links(kept_facts).select(
        "source", "seed_id", "page_url", F.col("link").alias("url"), F.lit("detail").alias("link_kind")
    )
    n = next_page_links(kept_facts).select(
        "source", "seed_id", "page_url", F.col("next_url").alias("url"), F.lit("list").alias("link_kind")
    )
    return allowed_links(d.unionByName(n), allowed_domains, "url")


def frontier_step(kept_facts: DataFrame, html_captures: DataFrame, allowed_domains: DataFrame) -> DataFrame:
    """Next crawl round: on-site links found on captured list pages that were never captured."""
    cands = crawl_candidates(kept_facts, allowed_domains)
    captured = html_captures.select("url").distinct()
    new = cands.join(captured, "url", "left_anti")
    return new.groupBy("source", "url").agg(
        F.when(F.max(F.col("link_kind") == "list"), F.lit("list")).otherwise(F.lit("detail")).alias("kind"),
        F.array_sort(F.collect_set("seed_id")).alias("seed_ids"),
        F.count_distinct("page_url").alias("found_on"),
    )


def crawl_to_fixpoint(kept_facts: DataFrame, seeds: DataFrame, allowed_domains: DataFrame,
                      method: str = "auto", pages: DataFrame | None = None) -> DataFrame:
    """Breadth-first crawl over captured pages from the seeds until a round reaches nothing new.

    ``kept_facts`` needs the list pages only if ``pages`` has the source, url and kind of all captured pages.

    The edge table (list page -> on-site link that has a capture, with the target's kind) is
    built and written once; :func:`crawl_depths` then gives every (seed, page) its smallest
    depth.
    """
    pages = (kept_facts if pages is None else pages).select("source", "url", "kind")
    edges = cut_lineage(
        crawl_candidates(kept_facts, allowed_domains)
        .select("source", F.col("page_url").alias("from_url"), "url")
        .distinct()
        .join(pages, ["source", "url"], "inner")
        .select("source", "from_url", "url", "kind"),
        "crawl-edges",
    )
    roots = seeds.select("source", F.col("seed_url").alias("url")).distinct().join(
        pages, ["source", "url"], "inner"
    ).select("source", F.col("url").alias("seed_url"), "url", "kind")
    return crawl_depths(edges, roots, method)


def crawl_depths(edges: DataFrame, roots: DataFrame, method: str = "auto") -> DataFrame:
    """Smallest hop count from each root to every page it reaches: source, seed_url, url, kind, depth.

    ``edges`` (source, from_url, url, kind) lead from list pages to captured pages of ``kind``;
    ``roots`` (source, seed_url, url, kind) are the captured seed pages, depth 0. Only list pages
    are followed. Two exact strategies:

    * ``jump``: when every list page is linked from at most one other list page (pagination
      chains and trees, the usual shape), the path back from a page is unique, so its depth is
      found by pointer jumping in O(log n) rounds however long the chains grow.
    * ``rounds``: plain breadth-first rounds, one per hop, for any graph.

    ``auto`` checks the in-degree of the list graph (one aggregation over the edge table) and
    picks ``jump`` when it holds.
    """
    if method == "auto":
        method = "jump" if _is_list_forest(edges) else "rounds"
    if method == "jump":
        return _depths_by_jumping(edges, roots)
    return _depths_by_rounds(edges, roots)


def _list_parents(edges: DataFrame) -> DataFrame:
    """List-to-list edges without self-loops, as (source, url, anc = linking page)."""
    return edges.filter((F.col("kind") == "list") & (F.col("from_url") != F.col("url"))).select(
        "source", "url", F.col("from_url").alias("anc")
    )


def _is_list_forest(edges: DataFrame) -> bool:
    """True when no list page is linked from two different list pages."""
    parents = _list_parents(edges).distinct()
    return parents.groupBy("source", "url").count().filter(F.col("count") > 1).isEmpty()


def _depths_by_jumping(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Depths on a list forest by pointer jumping.

    Every list page with a parent starts with ``anc`` = its parent and ``dist`` = 1. A page is
    *final* once ``anc`` is a root or a page without a parent. Each round, every open page
    jumps to its ancestor's ancestor and adds its distance, so after k rounds a pointer has
    covered 2^k links or stopped; ceil(log2(n + 1)) + 1 rounds reach every end. Pages whose
    path ends in a root are reached from that root's seed at ``dist``; roots linked from
    further roots (a small table, at most one row per seed) carry their own upstream roots
    along. Detail pages are leaves: their depth is one more than the nearest reached list
    page that links them, taken in one join and one aggregation.
    """
    parents = _list_parents(edges).distinct()
    root_urls = roots.select("source", F.col("url").alias("anc"), F.lit(True).alias("_root")).distinct()
    has_parent = parents.select("source", F.col("url").alias("anc"), F.lit(True).alias("_hp")).distinct()
    state = cut_lineage(
        parents.join(root_urls, ["source", "anc"], "left").join(has_parent, ["source", "anc"], "left").select(
            "source", "url", "anc", F.lit(1).alias("dist"),
            (F.col("_root").isNotNull() | F.col("_hp").isNull()).alias("final"),
        ),
        "crawl-jump",
    )
    n = state.count()
    for _ in range(max(1, math.ceil(math.log2(n + 1)) + 1)):
        if state.filter(~F.col("final")).isEmpty():
            break
        ancestor = state.select(
            "source", F.col("url").alias("anc"), F.col("anc").alias("_anc"),
            F.col("dist").alias("_dist"), F.col("final").alias("_final"),
        )
        jumped = state.filter(~F.col("final")).join(ancestor, ["source", "anc"], "left").select(
            "source", "url",
            F.coalesce(F.col("_anc"), F.col("anc")).alias("anc"),
            (F.col("dist") + F.coalesce(F.col("_dist"), F.lit(0))).alias("dist"),
            F.coalesce(F.col("_final"), F.lit(True)).alias("final"),
        )
        state = cut_lineage(state.filter(F.col("final")).unionByName(jumped), "crawl-jump")

    # nearest root above each list page, then the roots above that root
    near = state.filter(F.col("final")).join(root_urls, ["source", "anc"], "inner").select(
        "source", "url", F.col("anc").alias("seed_url"), F.col("dist").alias("depth")
    )
    root_up = near.join(root_urls.select("source", F.col("anc").alias("url")), ["source", "url"], "inner").filter(
        F.col("url") != F.col("seed_url")
    ).select("source", F.col("url").alias("root"), F.col("seed_url").alias("up"), F.col("depth").alias("d"))
    closure = cut_lineage(root_up, "crawl-roots")
    step = closure
    while not step.isEmpty():
        step = cut_lineage(
            step.join(root_up.select("source", F.col("root").alias("up"), F.col("up").alias("_up"),
                                     F.col("d").alias("_d")), ["source", "up"], "inner")
            .select("source", "root", F.col("_up").alias("up"), (F.col("d") + F.col("_d")).alias("d"))
            .filter(F.col("root") != F.col("up"))
            .join(closure, ["source", "root", "up"], "left_anti"),
            "crawl-roots",
        )
        closure = cut_lineage(closure.unionByName(step), "crawl-roots")
    via_upper = near.join(
        closure.select("source", F.col("root").alias("seed_url"), "up", "d"), ["source", "seed_url"], "inner"
    ).select("source", F.col("up").alias("seed_url"), "url", (F.col("depth") + F.col("d")).alias("depth"))

    lists = near.unionByName(via_upper).select("source", "seed_url", "url", F.lit("list").alias("kind"), "depth")
    reached_lists = lists.unionByName(roots.filter(F.col("kind") == "list").select(
        "source", "seed_url", "url", "kind", F.lit(0).alias("depth")))
    details = reached_lists.select("source", "seed_url", F.col("url").alias("from_url"), "depth").join(
        edges.filter(F.col("kind") == "detail"), ["source", "from_url"], "inner"
    ).select("source", "seed_url", "url", "kind", (F.col("depth") + 1).alias("depth"))
    everything = roots.select("source", "seed_url", "url", "kind", F.lit(0).alias("depth")).unionByName(
        lists).unionByName(details)
    return everything.groupBy("source", "seed_url", "url", "kind").agg(
        F.min("depth").cast("int").alias("depth")
    )


def _depths_by_rounds(edges: DataFrame, roots: DataFrame, compact_every: int = 8) -> DataFrame:
    """Breadth-first rounds until one reaches nothing new: each joins only the newly reached list pages with the edge table
    and anti-joins what each seed already reached. One written table per round keeps lineage
    short; the reached set is a union of those tables, compacted every few rounds.
    """
    frontier = cut_lineage(roots.select("source", "seed_url", "url", "kind", F.lit(0).alias("depth")))
    parts = [frontier]
    depth = 0
    while True:
        depth += 1
        reached = reduce(DataFrame.unionByName, parts)
        step = cut_lineage(
            frontier.filter(F.col("kind") == "list")
            .select("source", "seed_url", F.col("url").alias("from_url"))
            .join(edges, ["source", "from_url"], "inner")
            .select("source", "seed_url", "url", "kind")
            .distinct()
            .join(reached.select("seed_url", "url"), ["seed_url", "url"], "left_anti")
            .select("source", "seed_url", "url", "kind", F.lit(depth).alias("depth"))
        )
        if step.isEmpty():
            break
        parts.append(step)
        if len(parts) >= compact_every:
            parts = [cut_lineage(reduce(DataFrame.unionByName, parts))]
        frontier = step
    return reduce(DataFrame.unionByName, parts)
