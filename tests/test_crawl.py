"""The distributed crawl against a plain breadth-first search over the same edges."""

from __future__ import annotations

import os
from collections import deque

from stockfeed.jobs.run import CaptureRun
from stockfeed.operators import links as lk


def _bfs(seeds, pages, edges):
    out = {}
    for source, seed in seeds:
        if (source, seed) not in pages:
            continue
        depth = {seed: 0}
        todo = deque([seed])
        while todo:
            u = todo.popleft()
            if pages[(source, u)] != "list":
                continue
            for v in edges.get((source, u), ()):
                if (source, v) in pages and v not in depth:
                    depth[v] = depth[u] + 1
                    todo.append(v)
        for u, d in depth.items():
            out[(seed, u)] = (source, pages[(source, u)], d)
    return out


def test_crawl_matches_breadth_first_search(spark, data_root):
    run = CaptureRun(spark, os.path.join(data_root, "sf0.001"))
    got = {
        (r["seed_url"], r["url"]): (r["source"], r["kind"], r["depth"])
        for r in lk.crawl_to_fixpoint(run.kept, run.seed_plan, run.domains).collect()
    }
    pages = {(r["source"], r["url"]): r["kind"] for r in run.kept.select("source", "url", "kind").collect()}
    edges: dict[tuple[str, str], list[str]] = {}
    for r in lk.crawl_candidates(run.kept, run.domains).collect():
        edges.setdefault((r["source"], r["page_url"]), []).append(r["url"])
    seeds = {(r["source"], r["seed_url"]) for r in run.seed_plan.collect()}
    want = _bfs(seeds, pages, edges)
    assert got == want
    assert len(got) > 0


def _graph_frames(spark, kinds, links, seeds):
    """Edge and root frames of a hand-made site: kinds {url: kind}, links [(from, to)], seeds [url]."""
    edges = spark.createDataFrame(
        [("s", a, b, kinds[b]) for a, b in links if b in kinds], "source string, from_url string, url string, kind string"
    )
    roots = spark.createDataFrame(
        [("s", u, u, kinds[u]) for u in seeds if u in kinds], "source string, seed_url string, url string, kind string"
    )
    return edges, roots


def _expected(kinds, links, seeds):
    pages = {("s", u): k for u, k in kinds.items()}
    adj: dict[tuple[str, str], list[str]] = {}
    for a, b in links:
        adj.setdefault(("s", a), []).append(b)
    return _bfs({("s", u) for u in seeds}, pages, adj)


def _depths(df):
    return {(r["seed_url"], r["url"]): (r["source"], r["kind"], r["depth"]) for r in df.collect()}


# Made-up site shapes, each chosen to stress one part of the depth computation.
FOREST_SITE = dict(
    kinds={
        "a1": "list", "a2": "list", "a3": "list", "a4": "list", "b1": "list", "b2": "list",
        "c1": "list", "c2": "list", "x1": "list", "x2": "list", "d1": "detail", "d2": "detail",
        "d3": "detail", "d4": "detail", "droot": "detail",
    },
    links=[
        ("a1", "a2"), ("a2", "a3"), ("a3", "a4"), ("a4", "b1"),  # chain into another seed's root
        ("b1", "b2"), ("b2", "b2"),                               # self-loop on the last page
        ("c1", "c2"), ("c2", "c1"),                               # cycle through a root
        ("x1", "x2"), ("x2", "x1"),                               # cycle no seed reaches
        ("a2", "d1"), ("b2", "d1"), ("a4", "d2"), ("c2", "d3"), ("x1", "d4"),
        ("a1", "gone"), ("a3", "d1"),                             # link to an uncaptured page; repeat link
    ],
    seeds=["a1", "b1", "c1", "droot", "missing"],
)


def test_jumping_matches_breadth_first_search_on_a_forest(spark):
    site = FOREST_SITE
    edges, roots = _graph_frames(spark, **site)
    assert lk._is_list_forest(edges)
    want = _expected(**site)
    assert _depths(lk.crawl_depths(edges, roots, "jump")) == want
    assert _depths(lk.crawl_depths(edges, roots, "rounds")) == want
    assert want[("a1", "b2")] == ("s", "list", 5)
    assert ("a1", "x1") not in want


def test_auto_falls_back_to_rounds_when_a_page_has_two_parents(spark):
    site = dict(
        kinds={"r": "list", "p": "list", "q": "list", "m": "list", "d": "detail"},
        links=[("r", "p"), ("r", "q"), ("p", "m"), ("q", "m"), ("m", "d"), ("p", "p")],
        seeds=["r"],
    )
    edges, roots = _graph_frames(spark, **site)
    assert not lk._is_list_forest(edges)
    assert _depths(lk.crawl_depths(edges, roots)) == _expected(**site)


def test_rounds_follow_a_long_chain_below_a_page_with_two_parents(spark):
    chain = [f"p{i}" for i in range(20)]
    site = dict(
        kinds=dict.fromkeys(["r", "q", *chain], "list") | {"d": "detail"},
        links=[("r", "q"), ("r", "p0"), ("q", "p0"), *zip(chain, chain[1:], strict=False), (chain[-1], "d")],
        seeds=["r"],
    )
    found = _depths(lk.crawl_depths(*_graph_frames(spark, **site)))
    assert found == _expected(**site)
    assert found[("r", "d")] == ("s", "detail", 21)
