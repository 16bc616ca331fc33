"""Secrets in texts, also those hidden under layers of encoding.

A worklist holds the layers of a text, at first the text itself. Each layer is searched, and whatever
it holds in encoded form becomes a layer of its own: URL and Unicode escapes, base64, compressed
data. Every character of a layer knows which characters of the original text it came from, so a
secret found at any depth is reported where it stands in the text.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import lzma
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
LEAST_VALUE = 8
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

# A percent sign or backslash that is escaped itself, however often, is unwrapped in one step.
ESCAPE = re.compile(
    r"%(?:25)*([0-9A-Fa-f]{2})|\\(?:u005[cC])*(?:u([0-9A-Fa-f]{4})|x([0-9A-Fa-f]{2}))|&#(?:[xX]([0-9A-Fa-f]{1,6})|([0-9]{1,7}));"
)
BASE64 = re.compile(r"(?:[A-Za-z0-9+/]{60,}\r?\n)*[A-Za-z0-9+/_-]{16,}")
_URL_SAFE = str.maketrans("-_", "+/", "\r\n")


def _inflate(data: bytes, most: int) -> bytes:
    return zlib.decompressobj(47).decompress(data, most)


# First bytes of compressed data, and how to unpack at most so many bytes of it.
UNPACKERS: dict[bytes, Callable[[bytes, int], bytes]] = {
    b"\x1f\x8b": _inflate,
    b"\x78\x01": _inflate,
    b"\x78\x5e": _inflate,
    b"\x78\x9c": _inflate,
    b"\x78\xda": _inflate,
    b"BZh": lambda data, most: bz2.BZ2Decompressor().decompress(data, most),
    b"\xfd7zXZ\x00": lambda data, most: lzma.LZMADecompressor().decompress(data, most),
    b"\x28\xb5\x2f\xfd": lambda data, most: zstandard.ZstdDecompressor().stream_reader(data).read(most),
}
BROKEN = (zlib.error, OSError, EOFError, ValueError, lzma.LZMAError, zstandard.ZstdError)

FOUND = "array<struct<kind: string, start: long, end: long, via: string>>"


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, found and unopened.

    ``found`` lists kind, start, end and via of every secret, by start, then kind, then end. Places count
    code points of the whole text, and the end is exclusive. ``via`` names the layers that a secret was
    under, outermost first; it is empty for those that stand in the text as they are. ``unopened`` counts
    layers that were too large to unpack, see :func:`scan`. Null and empty texts hold nothing; rows
    that repeat an id or have none are searched like all others. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_scan_batches, f"id {kind}, found {FOUND}, unopened long").withColumnRenamed("id", id_col)


def _scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("via", pa.string())]))
    for batch in batches:
        results = [scan(text or "") for text in batch.column("text").to_pylist()]
        found = [[{"kind": KINDS[k], "start": s, "end": e, "via": via} for s, k, e, via in found] for found, _ in results]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(found, fields), pa.array([n for _, n in results], pa.int64())], ["id", "found", "unopened"])


def matches(text: str) -> Iterator[tuple[int, int, int]]:
    """Kind, start and end of what looks like a secret in ``text`` as it stands.

    A short value is dropped only after its match, so no other match starts inside it.
    """
    for m in ASSIGN.finditer(text):
        if m.end(1) - m.start(1) >= LEAST_VALUE:
            yield 0, m.start(), m.end()
    for kind, pattern in ((1, ACCESS), (2, HEX)):
        for m in pattern.finditer(text):
            yield kind, m.start(), m.end()


@dataclass
class Layer:
    """Text or bytes, and for each character or byte the start and end of its origin in the whole text."""

    data: str | bytes
    starts: np.ndarray
    ends: np.ndarray
    via: str

    def inner(self, data: str | bytes, first: np.ndarray, last: np.ndarray, via: str) -> Layer:
        """A layer made of this one; ``first`` and ``last`` are the places in it that each part came from."""
        return Layer(data, self.starts[first], self.ends[last], f"{self.via}>{via}" if self.via else via)


def scan(text: str, expansion: int = 64, least: int = 1 << 20) -> tuple[list[tuple[int, int, int, str]], int]:
    """Start, kind, end and layers of all secrets in ``text``, and how many layers stayed unopened.

    Layers are unwrapped until no new one turns up; one that was seen before at the same place is not
    searched again, which ends cycles. All layers together may hold ``expansion`` times the text's length,
    and ``least`` more. A layer beyond that, such as a decompression bomb, stays closed and is counted.
    """
    found = {(start, kind, end): "" for kind, start, end in matches(text)}
    unopened, allowed = 0, expansion * len(text) + least
    whole = np.arange(len(text) + 1)
    work = [Layer(text, whole[:-1], whole[1:], "")]
    seen = {(text, 0, len(text))}
    while work:
        layer = work.pop()
        if layer.via and isinstance(layer.data, str):
            for kind, start, end in matches(layer.data):
                found.setdefault((int(layer.starts[start]), kind, int(layer.ends[end - 1])), layer.via)
        for inner in unwrapped(layer, allowed):
            if inner is None or len(inner.data) > allowed:
                unopened += 1
                continue
            key = inner.data, int(inner.starts[0]), int(inner.ends[-1])
            if key not in seen:
                seen.add(key)
                allowed -= len(inner.data)
                work.append(inner)
    return sorted((start, kind, end, via) for (start, kind, end), via in found.items()), unopened


def unwrapped(layer: Layer, most: int) -> Iterator[Layer | None]:
    """The layers directly under this one; None for one of more than ``most`` bytes."""
    data = layer.data
    if isinstance(data, bytes):
        yield from _opened(layer, most)
        return
    if any(mark in data for mark in ("%", "\\", "&#")) and ESCAPE.search(data):
        yield _unescaped(layer)
    for m in BASE64.finditer(data):
        size = len(m[0].translate(_URL_SAFE))
        coded = m[0].translate(_URL_SAFE)[: size - (size % 4 == 1)]
        try:
            inner = base64.b64decode(coded + "=" * (-len(coded) % 4), validate=True)
        except binascii.Error:
            continue
        if _readable(inner) is None and not _unpacker(inner):
            continue
        place = m.start() + np.array([i for i, c in enumerate(m[0]) if c not in "\r\n"])
        byte = np.arange(len(inner))
        yield layer.inner(inner, place[byte * 8 // 6], place[(byte * 8 + 7) // 6], "base64")


def _unescaped(layer: Layer) -> Layer:
    """The layer with its escapes replaced; escaped bytes beyond ASCII, which no pattern asks for, become one character each."""
    keep = np.ones(len(layer.data), bool)

    def character(m: re.Match[str]) -> str:
        code = int(m[m.lastindex], 10 if m.lastindex == 5 else 16)
        keep[m.start() + 1 : m.end()] = False
        return chr(code) if code < 0x110000 else "�"

    text = ESCAPE.sub(character, layer.data)
    first = np.flatnonzero(keep)
    return layer.inner(text, first, np.append(first[1:], len(keep)) - 1, "escape")


def _opened(layer: Layer, most: int) -> Iterator[Layer | None]:
    """What bytes hold: more bytes if they are compressed, or else text."""
    if unpack := _unpacker(layer.data):
        try:
            inner = unpack(layer.data, most + 1)
        except BROKEN:
            return
        if inner:
            one = np.broadcast_to(0, len(inner))
            yield layer.inner(inner, one, one + len(layer.data) - 1, "compressed") if len(inner) <= most else None
    elif text := _readable(layer.data):
        data = np.frombuffer(layer.data, np.uint8)
        first = np.flatnonzero(data & 0xC0 != 0x80)
        yield layer.inner(text, first, np.append(first[1:], len(data)) - 1, "text")


def _unpacker(data: bytes) -> Callable[[bytes, int], bytes] | None:
    return next((unpack for start, unpack in UNPACKERS.items() if data.startswith(start)), None)


def _readable(data: bytes) -> str | None:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return None
