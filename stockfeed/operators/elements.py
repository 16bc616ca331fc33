"""Element extraction from captured HTML by tag, class and parent-path rules.

Each page is parsed once, inside a Spark task, for all the rules that apply to its source
and kind. Rules are data: a path of steps (tag, exact class, class token, id, child or
descendant axis, first-of-its-tag) and what to emit (an attribute, the element's whole text,
its direct text nodes). The result is one slim row per page holding an array of matches, so
that every later lookup (first match, label -> value, parent -> child) is a Spark
higher-order function on that row: no shuffle, and the markup never leaves the scan stage.

The parser is the standard library's tolerant ``html.parser`` with a small tree builder:
void elements are never opened, an end tag closes up to its nearest open match, ``li``
closes an open ``li`` and block elements close an open ``p``. A page cut short yields the
complete tags it holds. Script and style text is not markup; comments yield nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr keygen".split()
)
# Start tags that close an open <p> (HTML's implied end of a paragraph).
CLOSES_P = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul li".split()
)
# Elements that may sit between an open <p> and a new block without stopping the close.
PHRASING = frozenset("a abbr b bdi bdo cite code em font i kbd mark q s small span strong sub sup u".split())
# Markup as most pages write it, which needs none of the tolerant parser's care: a tag and the text up to the next one.
PLAIN_PIECE = re.compile(r'<(/?)([a-z][a-z0-9]*)((?: [a-z][a-z0-9-]*="[^"]*")*)>([^<]*)')
# Tags that the tolerant parser may meet after that. What follows a raw-text tag is up to that parser.
PLAIN_START = re.compile(r'<([a-z][a-z0-9]*)((?: [a-z][a-z0-9-]*="[^"&]*")*)>')
PLAIN_DOCTYPE = re.compile(r"<!DOCTYPE html>(?=<)")
PLAIN_ATTR = re.compile(r' ([a-z][a-z0-9-]*)="([^"]*)"')
PLAIN_END = re.compile(r"</([a-z][a-z0-9]*)>")
RAW_TEXT = frozenset("script style textarea title xmp iframe noembed noframes noscript plaintext".split())

# Matches take many times the memory of their markup as Python objects, so Arrow batches of pages are parsed in parts.
PAGES_AT_ONCE = 100


@dataclass(frozen=True)
class Step:
    """One element test in a rule path."""

    tag: str | None = None  # element name; None matches any element
    cls: str | None = None  # class attribute exactly equal to this text
    has_class: str | None = None  # class attribute contains this token
    id: str | None = None  # id attribute exactly equal
    child: bool = True  # direct child of the previous step (else any descendant)
    first_of_tag: bool = False  # first element of its tag among its parent's children


@dataclass(frozen=True)
class Rule:
    """A named element rule and what to emit for each match.

    A rule with ``attr`` matches only elements that carry that attribute. ``text`` emits the
    whole text of the element, ``own_texts`` its direct text nodes (split at child elements).
    ``text_contains`` keeps only elements whose whole text contains that substring.
    ``sources`` / ``kinds`` restrict the pages the rule runs on (None: all).
    """

    name: str
    path: tuple[Step, ...]
    attr: str | None = None
    text: bool = False
    own_texts: bool = False
    text_contains: str | None = None
    sources: tuple[str, ...] | None = None
    kinds: tuple[str, ...] | None = None

    def applies(self, source: str | None, kind: str | None) -> bool:
        return (self.sources is None or source in self.sources) and (
            self.kinds is None or kind in self.kinds
        )


MATCH_TYPE = T.StructType(
    [
        T.StructField("rule", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("eid", T.IntegerType()),
        T.StructField("parent", T.IntegerType()),
        T.StructField("attr", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("texts", T.ArrayType(T.StringType())),
    ]
)
MATCHES_TYPE = T.ArrayType(MATCH_TYPE)

class _Open:
    __slots__ = ("tag", "given", "eid", "parent", "tag_index", "child_counts", "pending", "last_was_text")

    def __init__(self, tag: str, given: str | list | dict, eid: int, parent: int):
        self.tag, self.given, self.eid, self.parent = tag, given, eid, parent
        self.tag_index = 0
        self.child_counts = None
        self.pending = ()  # matches waiting for this element's text
        self.last_was_text = False

    @property
    def attrs(self) -> dict:
        """The attributes, the first of a name; read only when a rule asks for them."""
        given = self.given
        if isinstance(given, dict):
            return given
        if isinstance(given, str):
            given = [(k, unescape(v)) for k, v in PLAIN_ATTR.findall(given)]
        self.given = {k: "" if v is None else v for k, v in reversed(given)}
        return self.given


class _PageParser(HTMLParser):
    def __init__(self, rules: list[Rule]):
        super().__init__(convert_charrefs=True)
        self.rules = rules
        self.by_tag: dict[str | None, list[Rule]] = {}
        for r in rules:
            self.by_tag.setdefault(r.path[-1].tag, []).append(r)
        self.of_any = self.by_tag.pop(None, [])
        self.counted = {step.tag for r in rules for step in r.path if step.first_of_tag}
        self.stack: list[_Open] = []
        self.root_counts: dict = {}
        self.next_eid = 0
        self.out: list[dict] = []
        self.text_open: list[dict] = []  # pending matches collecting whole text

    # -- tokens ---------------------------------------------------------------
    def read(self, html: str) -> None:
        """Read plain markup piece by piece; from the first other piece on, the page is the tolerant parser's."""
        at = html.find("<")
        if doctype := PLAIN_DOCTYPE.match(html, at):
            at = doctype.end()
        while piece := PLAIN_PIECE.match(html, at):
            end, (closes, tag, attrs, text) = piece.end(), piece.groups()
            if end == len(html) or (closes and attrs):
                break
            if closes:
                self.handle_endtag(tag)
            elif tag not in RAW_TEXT:
                self.handle_starttag(tag, attrs)
            else:
                end = html.find(f"</{tag}>", piece.start(4))
                text = html[piece.start(4):end]
                if end < 0 or "&" in text or "</" in text or "<!--" in text or ("<" in text and tag not in ("script", "style")):
                    break
                self.handle_starttag(tag, attrs)
            if text:
                self.handle_data(unescape(text) if "&" in text else text)
            at = end
        self.feed(html[max(at, 0):])

    def parse_starttag(self, i):
        tag = PLAIN_START.match(self.rawdata, i)
        if tag is None or tag[1] in RAW_TEXT:
            return super().parse_starttag(i)
        self.handle_starttag(tag[1], tag[2])
        return tag.end()

    def parse_endtag(self, i):
        tag = PLAIN_END.match(self.rawdata, i)
        if tag is None or self.cdata_elem is not None:
            return super().parse_endtag(i)
        self.handle_endtag(tag[1])
        return tag.end()

    def updatepos(self, i, j):
        """Count no lines: nothing asks for a tag's line."""
        return j

    # -- tree building -------------------------------------------------------
    def _close_top(self) -> None:
        el = self.stack.pop()
        for m in el.pending:
            self._finish(m)
        if self.stack:
            self.stack[-1].last_was_text = False

    def _finish(self, m: dict) -> None:
        if "_buf" in m:
            m["text"] = "".join(m.pop("_buf"))
            self.text_open.remove(m)
        if "_texts" in m:
            m["texts"] = m.pop("_texts")
        want = m.pop("_contains", None)
        keep = m.pop("_keep_text", True)
        if want is not None and (m.get("text") is None or want not in m["text"]):
            return
        if not keep:
            m["text"] = None
        self.out.append(m)

    def _implied_closes(self, tag: str) -> None:
        if tag == "li":
            for i in range(len(self.stack) - 1, -1, -1):
                t = self.stack[i].tag
                if t == "li":
                    while len(self.stack) > i:
                        self._close_top()
                    return
                if t in ("ul", "ol", "menu", "div", "table", "nav"):
                    return
        for i in range(len(self.stack) - 1, -1, -1):
            t = self.stack[i].tag
            if t == "p":
                while len(self.stack) > i:
                    self._close_top()
                return
            if t not in PHRASING:
                return

    def _step_ok(self, step: Step, el: _Open) -> bool:
        if step.tag is not None and step.tag != el.tag:
            return False
        if step.cls is not None and el.attrs.get("class") != step.cls:
            return False
        if step.has_class is not None and step.has_class not in (el.attrs.get("class") or "").split():
            return False
        if step.id is not None and el.attrs.get("id") != step.id:
            return False
        if step.first_of_tag and el.tag_index != 1:
            return False
        return True

    def _match(self, path: tuple[Step, ...], pi: int, si: int) -> bool:
        if si < 0 or not self._step_ok(path[pi], self.stack[si]):
            return False
        if pi == 0:
            return True
        if path[pi].child:
            return self._match(path, pi - 1, si - 1)
        return any(self._match(path, pi - 1, j) for j in range(si - 1, -1, -1))

    def _count(self, parent: _Open | None, tag: str) -> int:
        """The place of a new element among its parent's children of its tag, which rules for the first one ask for."""
        if parent is None:
            counts = self.root_counts
        elif parent.child_counts is None:
            counts = parent.child_counts = {}
        else:
            counts = parent.child_counts
        counts[tag] = counts.get(tag, 0) + 1
        return counts[tag]

    def handle_starttag(self, tag, attrs):
        """Open an element; ``attrs`` are pairs, or the text of plain attributes."""
        if tag in CLOSES_P:
            self._implied_closes(tag)
        parent = self.stack[-1] if self.stack else None
        self.next_eid += 1
        el = _Open(tag, attrs, self.next_eid, parent.eid if parent else 0)
        if tag in self.counted or None in self.counted:
            el.tag_index = self._count(parent, tag)
        if parent is not None:
            parent.last_was_text = False
        self.stack.append(el)
        rules = self.by_tag.get(tag, ())
        for rule in (*rules, *self.of_any) if self.of_any else rules:
            if not self._match(rule.path, len(rule.path) - 1, len(self.stack) - 1):
                continue
            if rule.attr is not None and rule.attr not in el.attrs:
                continue
            m = {
                "rule": rule.name,
                "eid": el.eid,
                "parent": el.parent,
                "attr": el.attrs.get(rule.attr) if rule.attr else None,
                "text": None,
                "texts": None,
            }
            if rule.text or rule.text_contains is not None:
                m["_buf"] = []
                m["_keep_text"] = rule.text
                if rule.text_contains is not None:
                    m["_contains"] = rule.text_contains
                self.text_open.append(m)
            if rule.own_texts:
                m["_texts"] = []
            if "_buf" in m or "_texts" in m:
                el.pending = (*el.pending, m)
            else:
                self.out.append(m)
        if tag in VOID_TAGS:
            self._close_top()

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self.stack and self.stack[-1].tag == tag:
            self._close_top()

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == tag:
                while len(self.stack) > i:
                    self._close_top()
                return

    def handle_data(self, data):
        for m in self.text_open:
            m["_buf"].append(data)
        if self.stack:
            top = self.stack[-1]
            for m in top.pending:
                if "_texts" in m:
                    if top.last_was_text and m["_texts"]:
                        m["_texts"][-1] += data
                    else:
                        m["_texts"].append(data)
            top.last_was_text = True

    def parse_marked_section(self, i, report=1):
        """Read '<![...' as browsers do: a comment up to the next '>', whatever it says."""
        return self.parse_bogus_comment(i, report)

    def handle_comment(self, data):
        if self.stack:
            self.stack[-1].last_was_text = False

    def finish(self) -> list[dict]:
        while self.stack:
            self._close_top()
        self.out.sort(key=lambda m: m["eid"])
        counters: dict = {}
        for m in self.out:
            counters[m["rule"]] = counters.get(m["rule"], 0) + 1
            m["pos"] = counters[m["rule"]]
        return self.out


def parse_page(html: str | None, rules: list[Rule]) -> list[dict]:
    """All matches of ``rules`` on one page, in document order, each with its 1-based pos."""
    if not html or not rules:
        return []
    p = _PageParser(rules)
    p.read(html)
    return p.finish()


def few_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most PAGES_AT_ONCE."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)


def extract_elements(
    pages: DataFrame,
    rules: Iterable[Rule],
    keep: tuple[str, ...] = ("capture_id", "source", "kind", "url", "seed_id", "fetched_at"),
    html_col: str = "html",
) -> DataFrame:
    """One row per page: the ``keep`` columns plus ``matches`` (array of rule matches).

    Only the markup goes to Python, as a plain function's input: Spark hands that over 100 pages at a time, where an
    Arrow batch has 10,000 pages of any size, all in memory at once.
    """
    rules, of_kind = list(rules), {}

    def matches(html: str | None, source: str | None, kind: str | None) -> list[tuple]:
        if (source, kind) not in of_kind:
            of_kind[source, kind] = [r for r in rules if r.applies(source, kind)]
        return [tuple(m[name] for name in MATCH_TYPE.names) for m in parse_page(html, of_kind[source, kind])]

    parsed = F.udf(matches, MATCHES_TYPE, useArrow=False)
    given = [F.col(c) if c in keep else F.lit(None).cast("string") for c in ("source", "kind")]
    return pages.select(*keep, parsed(html_col, *given).alias("matches"))


def rule_matches(matches: Column, rule: str) -> Column:
    """The matches of one rule, in document order."""
    return F.filter(matches, lambda m: m["rule"] == F.lit(rule))
