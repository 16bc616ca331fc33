"""Page texts, web archives, nearest vectors and licences on small made-up input with odd rows."""

from __future__ import annotations

import gzip
import hashlib
import os
import textwrap
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockfeed.llm.licenses import TEMPLATES, Matcher, scan_licenses
from stockfeed.llm.neighbours import chi_square_quantile, nearest_vectors
from stockfeed.llm.page_text import extract_text, main_text
from stockfeed.llm.warc import normalise, page_records, read_records, write_archives

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
<header>Site</header><nav><ul><li><a href=/>Home</a><li><a href=/b>News</a></ul></nav><div class="cookie-notice">We use cookies</div>
<div id="page"><div class="ad">Buy now</div><h1>A &amp; B</h1><div class="part"><p>First  long\n paragraph of text, with a <a href=x>link</a> in it.
<p>Second &eacute;t&#233; <b>bold</b>word.<br>Same block.</div><div><p>Third one, in another part of the page, which is long too.</p></div>
<form>Name <input name=a></form><div class="comments"><p>Reader: nice article, I liked it very much indeed!</p></div></div>
<aside>More</aside><script>var x = "</p>";</script><footer>&copy; Site</footer></body></html>"""


def test_main_text():
    text = "First long paragraph of text, with a link in it.\nSecond été boldword. Same block.\nThird one, in another part of the page, which is long too."
    assert main_text(PAGE) == "A & B\n" + text
    assert main_text("<nav><a>menu menu menu menu<article><h1>T</h1><p>Hi.<article class=comment><p>No</article></article>") == "T\nHi."
    assert [main_text(x) for x in (None, "", "<html><body></body></html>", "just text", "<p>cut of", "<p>a</p><foo")] == ["", "", "", "just text", "cut of", "a"]
    assert main_text("<div>" * 5000 + "deep") == "deep"


def test_wrappers_and_teasers_do_not_hide_the_article():
    parts = [f"Part {i} of the report says at some length what happened on that day in the town." for i in range(4)]
    report, want = "".join(f"<p>{x}</p>" for x in parts), "\n".join(parts)
    extras = '<div class="comments">' + '<div class="comment"><p>I liked this report very much!</p></div>' * 20 + "</div>"
    for start, end in (
        ('<form action="/page.aspx">', "</form>"),
        ('<div class="content-sidebar-wrap">', "</div>"),
        ('<form><div class="main-with-sidebar">', "</div></form>"),
    ):
        assert main_text(f"<body>{start}<div>{report}</div>{extras}{end}</body>") == want
    teaser = "<aside><article><h2>Also new</h2><p>A short teaser.</p></article><p>More</p></aside>"
    assert main_text(f"<body>{teaser}<div>{report}</div></body>") == want
    assert main_text(f"<body><div>{report}</div>{teaser}</body>") == want


def test_names_made_from_the_article_do_not_hide_its_text():
    parts = [f"Part {i} of the report says at some length what happened on that day in the town." for i in range(4)]
    for element, text in (
        ('<h2 id="related-work">Related work</h2>', "Related work"),
        ('<h2 id="comments">Comments on the plan</h2>', "Comments on the plan"),
        ('<p title="the hidden valley">A valley.</p>', "A valley."),
        ("<p data-x='class=\"ad\" hidden'>A quote.</p>", "A quote."),
        ('<div class="share-price">The share costs 5 dollars.</div>', "The share costs 5 dollars."),
        ("<header><h1>The title</h1></header>", "The title"),
    ):
        page = f"<body><header><h1>The site</h1></header><article>{element}{''.join(f'<p>{x}</p>' for x in parts)}</article></body>"
        assert main_text(page) == "\n".join([text, *parts])
    for extra in ('<p class="ad">Buy!</p>', '<div class="share-buttons">Share</div>', '<div id="comment-list"><p>Nice.</p></div>', "<p hidden>x</p>", '<p style="x:y;display: none">x</p>'):
        assert main_text(f"<article>{''.join(f'<p>{x}</p>' for x in parts)}{extra}</article>") == "\n".join(parts)


@pytest.mark.parametrize("piece", ["<a x ", "<a x='", "<a x=\"'", "<", "<!", "</", "<p><a x", "<script>", "<title ", "<a 'b' \"c"])
def test_long_broken_pages_are_read_at_once(piece):
    start = time.monotonic()
    for end in ("", ">", "'>", '">'):
        main_text("<p>text</p>" + piece * (500_000 // len(piece)) + end)
    assert time.monotonic() - start < 30


def test_extract_text_keeps_every_row(spark):
    rows = [(1, "u", "<p>a</p>", "x"), (1, "u", "<p>a</p>", "x"), (None, None, None, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert sorted(map(tuple, extract_text(pages).collect()), key=str) == [(1, "u", "a"), (1, "u", "a"), (None, None, "")]
    assert extract_text(pages.limit(0)).collect() == []


def test_archives_round_trip(spark, scratch_dir):
    long = "<p>ü\r\n\r\nWARC/1.1\r\n</p>" * 20
    rows = [(5, "http://a", long), (3, "http://b\r\nX: y", long), (9, None, long), (3, "http://b", long), (7, "u", "short"), (8, "u", "short"), (1, "u", None), (None, "u", long)]
    records = page_records(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2))
    write_archives(records, f"{scratch_dir}/streams")
    index = normalise(spark, f"{scratch_dir}/streams", scratch_dir)
    found = read_records(index).collect()
    digest = hashlib.sha256(long.encode()).hexdigest()
    kinds = sorted((r.record_id.split(":")[2], r.record_type, r.refers_to, bytes(r.payload)) for r in found)
    first = f"<urn:page:3:{digest}>"
    revisits = [(i, "revisit", first, b"") for i in ("", "5", "9")]
    responses = [("1", "response", None, b""), *[("3", "response", None, long.encode())] * 2, *((i, "response", None, b"short") for i in "78")]
    assert kinds == sorted(revisits + responses, key=lambda x: x[0])
    for row in index.collect():  # each record is a gzip member of its own
        with open(row.archive.removeprefix("file:"), "rb") as file:
            file.seek(row.offset)
            record = gzip.decompress(file.read(row.length))
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n") and row.record_id.encode() in record
    assert sum(os.path.getsize(f"{scratch_dir}/archives/{x}") for x in os.listdir(f"{scratch_dir}/archives") if x.endswith(".gz")) == sum(r.length for r in index.collect())


def test_archives_of_no_pages(spark, scratch_dir):
    nothing = spark.createDataFrame([], "page_id long, url string, html string")
    write_archives(page_records(nothing), f"{scratch_dir}/streams")
    assert read_records(normalise(spark, f"{scratch_dir}/streams", scratch_dir)).collect() == []


def test_nearest_vectors(spark):
    vectors = np.random.default_rng(3).standard_normal((900, 16)) * np.linspace(0.5, 2, 900)[:, None]
    vectors[10] = vectors[11]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [1.0, None] * 8), (2060, [float("nan")] * 16), (2080, [1.0]), (None, [1.0] * 16), rows[20]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found: dict = {}
    for r in nearest_vectors(table, F.col("vec_id") % 20 == 0, k=10, tree_rows=200).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(found[r.query_id])
    hits = 0
    for i in range(0, 900, 20):
        scores = vectors @ vectors[i]
        best = [j for j in np.lexsort((np.arange(900), -scores)) if j != i][:10]
        hits += len({j for j, _ in found[i]} & set(best))
        assert all(abs(s - scores[j]) < 1e-9 for j, s in found[i]) and len(found[i]) == 10
    assert set(found) == set(range(0, 900, 20)) and hits >= 0.9 * 450
    assert nearest_vectors(table.limit(0), F.col("vec_id") % 20 == 0).collect() == []


def test_clustered_vectors_need_few_comparisons(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((60, 32))[rng.integers(0, 60, 6000)] + 0.1 * rng.standard_normal((6000, 32))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[100:2100] = vectors[100]  # a very common vector
    table = spark.createDataFrame([(i, v.tolist(), "x", 1.0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, id string, score double")
    found = nearest_vectors(table, F.col("vec_id") % 100 == 0, k=10, tree_rows=300).toPandas()
    hits = 0
    for i, rows in found.groupby("query_id"):
        scores = vectors @ vectors[i]
        best = [j for j in np.lexsort((np.arange(6000), -scores.round(12))) if j != i][:10]
        hits += len(set(rows.vec_id) & set(best))
        if 100 <= i < 2100:
            assert rows.sort_values("rank").vec_id.tolist() == best
    assert found.query_id.nunique() == 60 and hits >= 0.9 * 600
    assert found.groupby("query_id").verified.first().mean() < 0.1 * 6000


def test_chi_square_quantile():
    assert abs(chi_square_quantile(0.95, 8) - 15.507) < 0.001 and abs(chi_square_quantile(0.99, 2) - 9.210) < 0.001


def test_licences_are_found_and_inherited(spark):
    notice = "code\n# Licensed under the Apache License, Version 2.0.\ncode"
    files = [
        ("LICENSE", "Released under the MIT License."), ("a/x.py", "code"), ("a/y.py", notice), ("a/b/COPYING", TEMPLATES["GPL-3.0"][1]),
        ("a/b/c/z.py", None), ("a/b/c/z.py", ""), ("top.py", "x" * 100_000), (None, "code"),
    ]
    found = scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    assert len(found) == len(files)
    assert {(r.path, r.license, r.license_path) for r in found} == {
        ("LICENSE", "MIT", "LICENSE"), ("a/x.py", "MIT", "LICENSE"), ("a/y.py", "Apache-2.0", "a/y.py"), ("a/b/COPYING", "GPL-3.0", "a/b/COPYING"),
        ("a/b/c/z.py", "GPL-3.0", "a/b/COPYING"), ("top.py", "MIT", "LICENSE"), (None, None, None),
    }
    other = spark.createDataFrame([("src/a.py", "code")], "path string, text string")
    assert scan_licenses(other).first().license is None and scan_licenses(other.limit(0)).collect() == []


def test_wrapped_headers_and_versions():
    for name, variants in TEMPLATES.items():
        for text in variants:
            for width, lead in ((80, " * "), (60, "# "), (70, "")):
                lines = textwrap.wrap(text, width, initial_indent=lead, subsequent_indent=lead)
                found = Matcher().scan("\n".join(["int a = 1;", "", *lines, "", "int main() { return a; }"]))
                assert found[1] == name and found[0] > 0.9, (text, found)


def test_every_template_matches_itself_best():
    matcher = Matcher()
    for name, texts in TEMPLATES.items():
        for text in texts:
            score, found = matcher.scan("first line\n" + text + "\nlast line")
            assert found == name and score > 0.99
