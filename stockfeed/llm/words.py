"""Hashes of the words and word shingles of whole texts, computed with numpy.

Words are runs of bytes other than space and the five ASCII control spaces; A-Z count as a-z.
Every hash is a 63-bit number, so it orders alike as a signed and as an unsigned value.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

CHUNK_BYTES = 1 << 19

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and their inverses, kept and grown as needed."""
    global _powers, _inverses
    if len(_powers) < size:
        size = max(size, CHUNK_BYTES * 2)
        for value, name in ((_BASE, "_powers"), (pow(_BASE, -1, 1 << 64), "_inverses")):
            table = np.full(size, value, dtype=np.uint64)
            table[0] = 1
            globals()[name] = np.cumprod(table, dtype=np.uint64)
    return _powers, _inverses


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit numbers over all bits; different inputs stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: Sequence[bytes], endings: bool = False) -> tuple[np.ndarray, ...]:
    """Hashes of all words in order, and how many words each text has.

    With ``endings`` also a number for the last two bytes of each word; one byte counts with a space.
    """
    data = np.frombuffer(b"\n".join([b"", *texts, b""]).lower(), dtype=np.uint8)
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    powers, inverses = _power_tables(len(data))
    sums = np.cumsum(powers[: len(data)] * (data + np.uint64(1)), dtype=np.uint64)
    hashes = mix((sums[ends - 1] - sums[starts - 1]) * inverses[starts])
    bounds = np.cumsum([1, *(len(t) + 1 for t in texts)])
    counts = np.diff(np.searchsorted(starts, bounds))
    if not endings:
        return hashes, counts
    last = data[ends - 1].astype(np.int64) | np.where(ends - starts > 1, data[ends - 2], 32).astype(np.int64) << 8
    return hashes, counts, last


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans of ``data``; equal bytes hash alike wherever they stand."""
    powers, inverses = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(powers[: len(data)] * (data + np.uint64(1)), dtype=np.uint64, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def chunks(texts: Sequence[bytes], size: int = CHUNK_BYTES) -> Iterator[tuple[int, Sequence[bytes]]]:
    """Consecutive texts of about ``size`` bytes together, with the place of the first."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= size:
            yield start, texts[start : i + 1]
            start, held = i + 1, 0
    if start < len(texts):
        yield start, texts[start:]


def shingle_sets(texts: Sequence[bytes], words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; a shorter text has its whole word sequence as one."""
    for _, some in chunks(texts):
        hashes, counts = word_hashes(some)
        rolled = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
        for j in range(words):
            rolled = rolled * np.uint64(_BASE) + hashes[j : j + len(rolled)]
        rolled = mix(rolled) >> np.uint64(1)
        start = 0
        for count in counts:
            if count >= words:
                found = np.unique(rolled[start : start + count - words + 1])
            elif count:
                whole = np.uint64(count)
                for h in hashes[start : start + count]:
                    whole = np.multiply(whole, np.uint64(_BASE), dtype=np.uint64) + h
                found = mix(np.array([whole])) >> np.uint64(1)
            else:
                found = rolled[:0]
            yield found.view(np.int64)
            start += count
