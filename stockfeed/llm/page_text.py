"""Main text of web pages by composite text density.

Every element gets a density: its characters per tag, lowered the more of them are links. The element
whose children have the largest sum of densities holds the article; from there the search goes up
towards the body, as far as elements are at least as dense as the body itself.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements without content, elements that hold no article text, and those that start a new block.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
DROPPED = frozenset(
    "head script style noscript template iframe object svg math canvas audio video nav header footer aside menu "
    "button select textarea input dialog".split()
)
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr "
    "html li main ol p pre section summary table tbody td tfoot th thead title tr ul".split()
)
#: Words in a class, id or role that mark menus, adverts, notices, reader comments and the like.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice notices "
    "pagination popup promo promoted promotion related replies respond search share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget".split()
)
#: Words before a mark that say what a container has or lacks, not what it is.
ABOUT = frozenset("has with no without".split())
#: Words behind a mark that only name a part or shape; any other word there makes it a name for something else (share-price).
SHAPES = frozenset(
    "area articles bar block body box button buttons by center column container content count form group head heading icon icons "
    "inner item items layer left link links list main media message module outer overlay pane panel post posts right row section "
    "signup slot stories story text this thread title top unit wrap wrapper zone".split()
)
#: Text of the article itself, whose ids are often made from its words.
PROSE = frozenset("h1 h2 h3 h4 h5 h6 p blockquote pre figure table".split())
#: Elements that a new one of the same kind ends.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"},
}
IN_P = BLOCKS | {"form"} | DROPPED - {"script", "noscript", "template", "object", "iframe", "button", "select", "textarea", "input", "svg"}

_RAW = "script|style|textarea|title|iframe|noscript|template"
QUOTED, PLAIN = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+""", "[^<>]*+"


def _token(inside: str, *more: str) -> re.Pattern[str]:
    """Comments, elements whose content is not markup, tags and declarations; ``inside`` is what a tag holds before its end."""
    return re.compile(
        "|".join((
            r"<!--.*?(?:-->|\Z)",
            rf"<(?P<raw>{_RAW})(?=[\s/>]){inside}>.*?(?:</(?P=raw)\s*>|\Z)",
            rf"<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>{inside})>",
            r"<[!?/][^>]*(?:>|\Z)",
            *more,
        )),
        re.I | re.S,
    )


TOKEN, BROKEN_TOKEN = _token(QUOTED), _token(PLAIN, r"<[a-z][^<>]*")
START = re.compile(r"<(?=[a-z/!?])", re.I)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s"'>]++))?+|"[^"]*+"|'[^']*+'""")
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Element:
    __slots__ = ("tag", "parent", "parts", "chars", "link_chars", "tags", "link_tags", "density", "doubtful")

    def __init__(self, tag: str, parent: Element | None) -> None:
        self.tag, self.parent = tag, parent
        self.parts: list[str | Element] = []
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density = 0.0
        self.doubtful = False


def is_dropped(tag: str, rest: str) -> bool:
    """Whether an element is none of the article's by its tag, or hidden."""
    if tag in DROPPED:
        return True
    for name, value in ATTRIBUTE.findall(rest) if rest else ():
        name = name.lower()
        if name == "hidden" or name == "style" and "display:none" in value.replace(" ", "").lower():
            return True
    return False


def is_doubtful(tag: str, rest: str) -> bool:
    """Whether an element is a form or has a mark, which the wrapper of a whole page may have too."""
    if tag == "form":
        return True
    judged = ("class", "role") if tag in PROSE else ("class", "id", "role")
    for name, value in ATTRIBUTE.findall(rest) if rest else ():
        for label in value.strip("\"'").split() if name.lower() in judged else ():
            words = [x.lower() for x in WORDS.findall(label)]
            while len(words) > 1 and words[-1] in SHAPES:
                words.pop()
            if words and words[-1] in MARKS and words[0] not in ABOUT and (tag not in PROSE or len(words) == 1):
                return True
    return False


def in_article(element: Element | None) -> bool:
    while element and element.tag != "article":
        element = element.parent
    return element is not None


def without_extras(elements: list[Element], kept: Element | None) -> list[Element]:
    """Take out the doubtful elements, but for those with most of the page's unlinked text or with ``kept`` in them.

    Inner elements go first. An outer one needs most of the text before and after that, so neither
    a list of many comments nor the comments within a wrapper count for it.
    """
    if not any(x.doubtful for x in elements):
        return elements
    while kept:
        kept.doubtful = False
        kept = kept.parent
    own = {id(x): 0 if x.tag == "a" else sum(len(part.strip()) for part in x.parts if isinstance(part, str)) for x in elements}
    given, left = dict(own), dict(own)
    for x in reversed(elements):
        if x.parent and x.parent.tag != "a":
            given[id(x.parent)] += given[id(x)]
    everything = remaining = given[id(elements[0])]
    gone = set()
    for x in reversed(elements):
        if x.doubtful and (2 * given[id(x)] <= everything or 2 * left[id(x)] <= remaining):
            gone.add(id(x))
            remaining -= left[id(x)]
        elif x.parent and x.parent.tag != "a":
            left[id(x.parent)] += left[id(x)]
    found = []
    for x in elements:
        if x.parent and id(x.parent) in gone:
            gone.add(id(x))
        if id(x) not in gone:
            x.parts = [" " if id(part) in gone else part for part in x.parts]
            found.append(x)
    return found


def tokens(page: str) -> Iterator[re.Match[str]]:
    """The tokens of a page in order.

    A tag without an end, mostly for want of a quotation mark, is looked for up to the end of the page. That
    happens once; from there on tags end at the next bracket, wherever quotation marks stand.
    """
    pattern, at = TOKEN, 0
    while start := START.search(page, at):
        token = pattern.match(page, start.start())
        if not token:
            pattern = BROKEN_TOKEN
            token = pattern.match(page, start.start())
        if token:
            yield token
        at = token.end() if token else start.end()


def parse(page: str) -> list[Element]:
    """The elements of a page in order, without those that are dropped; the first one is the root.

    The header of the page goes, that of an article stays, since it holds the title.
    """
    root = Element("html", None)
    elements, here, at = [root], root, 0
    opening = None
    skipped, depth, marked = "", 0, False

    def close(tags: Iterable[str], within: frozenset[str]) -> Element:
        """Where the page goes on once the nearest open element of these tags has ended."""
        found = here
        while found.parent and found.tag not in tags:
            if found.tag in within:
                return here
            found = found.parent
        return found.parent or here

    for token in tokens(page):
        if token.start() > at and not skipped:
            here.parts.append(html.unescape(page[at : token.start()]))
        at, tag, ends = token.end(), (token["tag"] or "").lower(), bool(token["end"])
        first = tag in ("article", "main") and not marked and not ends
        marked = marked or first
        if skipped and not first:  # until the dropped element ends, only others of its name matter
            depth += (tag == skipped) * (-1 if ends else 1)
            skipped = skipped if depth else ""
        elif ends:
            here = close({tag}, frozenset() if tag in BLOCKS else BLOCKS)
        elif tag and tag != "html":
            skipped = ""  # the page's article ends a menu that was never closed
            if tag in IN_P:
                here = close({"p"}, BLOCKS)
            if tag in ENDED_BY:
                here = close(ENDED_BY[tag], frozenset({"ul", "ol", "dl", "table", "select"}))
            if tag == "br":
                here.parts.append(" ")
                continue
            doubtful = tag != "body" and not first and is_doubtful(tag, token["rest"])
            empty = tag in VOID or token["rest"].endswith("/")
            dropped = is_dropped(tag, token["rest"]) and not (tag == "header" and in_article(here))
            if tag != "body" and not first and dropped or doubtful and empty:
                here.parts.append(" ")
                if not empty:
                    skipped, depth = tag, 1
            else:
                child = Element(tag, here)
                child.doubtful = doubtful
                opening = child if first else opening
                here.parts.append(child)
                elements.append(child)
                if tag not in VOID:
                    here = child
    if at < len(page) and not skipped:
        here.parts.append(html.unescape(page[at:]))
    return without_extras(elements, opening)


def measure(elements: list[Element]) -> None:
    """Count characters and tags, all and those of links, and work out each element's density."""
    for x in reversed(elements):
        x.chars += sum(len(part.strip()) for part in x.parts if isinstance(part, str))
        if x.tag == "a":
            x.link_chars, x.link_tags = x.chars, x.tags + 1
        if x.parent:
            x.parent.chars += x.chars
            x.parent.link_chars += x.link_chars
            x.parent.tags += x.tags + 1
            x.parent.link_tags += x.link_tags
    body = elements[0]
    linked = body.link_chars / max(1, body.chars)
    for x in elements:
        if x.chars:
            base = math.log(x.chars / max(1, x.chars - x.link_chars) * x.link_chars + linked * x.chars + math.e)
            ratio = x.chars / max(1, x.link_chars) * max(1, x.tags) / max(1, x.link_tags)
            x.density = x.chars / max(1, x.tags) * math.log(max(ratio, 1.0) + 1) / math.log(base + 1)


def article(elements: list[Element]) -> Element:
    """The element that holds the article: within those that the page marks as articles, or apart from them if that is denser."""
    measure(elements)
    marked = {id(x) for x in elements if x.tag in ("article", "main") and x.chars}
    around = set()
    for x in elements:
        if id(x) in marked:
            above = x.parent
            while above and id(above) not in around:
                around.add(id(above))
                above = above.parent
    within, apart = [], []
    for x in elements:
        if x.parent and id(x.parent) in marked:
            marked.add(id(x))
        if id(x) in marked or id(x) not in around:
            score = sum(part.density for part in x.parts if isinstance(part, Element))
            (within if id(x) in marked else apart).append((score, x))
    best = max(within + apart, key=lambda found: found[0])[1]
    least, found, above = elements[0].density, best, best.parent
    while above and above.parent:
        if above.tag in ("article", "main") or above.tag != "body" and above.density >= least:
            found = above
        above = above.parent
    return found


def text_of(element: Element) -> str:
    """Text of an element: its blocks in order, one on each line."""
    blocks, line = [], []

    def end_block() -> None:
        if text := " ".join("".join(line).split()):
            blocks.append(text)
        line.clear()

    stack: list[Element | str | None] = [element]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            line.append(part)
        elif part is None:
            end_block()
        elif part.tag in BLOCKS:
            end_block()
            stack += [None, *reversed(part.parts)]
        else:
            stack += reversed(part.parts)
    end_block()
    return "\n".join(blocks)


def main_text(page: str | None) -> str:
    """The article of a page as text; empty if there is none."""
    return text_of(article(parse(page))) if page else ""


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per row of ``pages``: id, url and text, the page's article.

    Null and empty pages, and those without an article, have an empty text. Broken and cut markup is
    read as far as it goes. Rows that repeat an id are read each. Other columns are not read.
    """
    rows = pages.select(id_col, url_col, F.col(html_col).cast("string").alias("_html"))

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x) for x in batch.column("_html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(id_col), batch.column(url_col), texts], [id_col, url_col, "text"])

    kinds = dict(rows.dtypes)
    return rows.mapInArrow(extract, f"`{id_col}` {kinds[id_col]}, `{url_col}` {kinds[url_col]}, text string")
