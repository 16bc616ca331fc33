"""SentencePiece encoding that keeps track of where each piece lies in the original text.

The text is normalised here: the longest key of the model's compiled character map that starts at
a place is replaced by its value, white space is treated as the model asks, and every byte
produced records the byte of the source that it came from. The library then splits the normalised
text with its own normaliser switched off, and each piece is projected onto the source.
"""

from __future__ import annotations

import functools
import re
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockfeed.llm.batches import list_column

SPACE = "▁".encode()
TAIL = re.compile(b"(?: |" + SPACE + rb")+\Z")


def encode_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ids, starts, ends, n_bytes and decoded.

    ``ids`` are those that the library gives for the whole text, without begin or end ids;
    ``starts`` and ``ends`` are the byte span of each piece in the UTF-8 text, and ``decoded`` is
    what the ids decode to. Null and empty texts give empty lists and an empty text. Rows that
    repeat an id or have none are encoded like all others. Other columns are not read. The model
    file is sent to the executors, which need no copy of their own.
    """
    spark = docs.sparkSession
    name = model_path.rstrip("/").rpartition("/")[2]
    spark.sparkContext.addFile(model_path)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(SparkFiles.get(name))
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [x or "" for x in part.column("text").to_pylist()]
                found = [encoder.encode(x) for x in texts]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        *(list_column([x[k] for x in found], pa.int32()) for k in range(3)),
                        pa.array([len(x.encode()) for x in texts], pa.int64()),
                        pa.array([encoder.decode(x[0]) for x in found], pa.string()),
                    ],
                    ["id", "ids", "starts", "ends", "n_bytes", "decoded"],
                )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = "id long, ids array<int>, starts array<int>, ends array<int>, n_bytes long, decoded string"
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_col)


@functools.lru_cache(maxsize=2)
def encoder_of(path: str) -> OffsetEncoder:
    with open(path, "rb") as file:
        return OffsetEncoder(file.read())


class OffsetEncoder:
    """Encodes and decodes with one model; see the module's text."""

    def __init__(self, model: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec = next((value for tag, value, _ in fields(model) if tag == 3), b"")
        self.normalizer = Normalizer(spec)
        # the same model with a normaliser that changes nothing
        plain = b"".join(raw for tag, _, raw in fields(model) if tag != 3)
        plain += _field(3, _field(1, b"identity") + b"\x18\x00\x20\x00\x28\x00")
        self.splitter = sentencepiece.SentencePieceProcessor(model_proto=plain)
        count = self.library.get_piece_size()
        self.sizes = np.array(
            [1 if self.library.is_byte(i) else len(self.library.id_to_piece(i).encode()) for i in range(count)]
        )
        self.unknown = self.library.unk_id()

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the pieces, and the start and end of each in the UTF-8 bytes of ``text``."""
        normal, source = self.normalizer.normalize(text.encode())
        ids = np.array(self.splitter.encode(normal.decode()), dtype=np.int32)
        sizes = self.sizes[ids]
        if (ids == self.unknown).any():
            sizes = np.array([len(x.encode()) for x in self.splitter.encode(normal.decode(), out_type=str)])
        ends = np.cumsum(sizes)
        return ids, source[ends - sizes], source[ends]

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist()) if len(ids) else ""


class Normalizer:
    """Replaces the longest keys of a compiled character map and treats white space by the model's rules."""

    def __init__(self, spec: bytes) -> None:
        given = {tag: value for tag, value, _ in fields(spec)}
        self.dummy_prefix, self.trim, self.escape = (bool(given.get(tag, 1)) for tag in (3, 4, 5))
        self.units, self.values = np.zeros(0, np.uint32), b""
        if table := given.get(2):
            size = struct.unpack_from("<I", table)[0]
            self.units, self.values = np.frombuffer(table[4 : 4 + size], "<u4").tolist(), table[4 + size :]

    def longest(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest key at ``start``, read from the double-array trie.

        A unit holds the label in its low byte, a flag for keys that end there in bit 8, and the
        distance to its children above; the child unit without a label holds the place of the value.
        """
        found, at = None, 0
        unit = self.units[0]
        at ^= (unit >> 10) << ((unit & 512) >> 6)
        for end in range(start, len(text)):
            at ^= text[end]
            unit = self.units[at]
            if unit & 0x800000FF != text[end]:
                break
            at ^= (unit >> 10) << ((unit & 512) >> 6)
            if unit & 256:
                value = self.units[at] & 0x7FFFFFFF
                found = end + 1 - start, self.values[value : self.values.index(b"\0", value)]
        return found

    def mapped(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Bytes after replacement, and for each the start of the source character or key."""
        if not len(self.units):
            return np.frombuffer(text, np.uint8), np.arange(len(text))
        out, source, at = bytearray(), [], 0
        while at < len(text):
            size = 1 + (text[at] >= 0xC0) + (text[at] >= 0xE0) + (text[at] >= 0xF0)
            size, value = self.longest(text, at) or (size, text[at : at + size])
            out += value
            source += [at] * len(value)
            at += size
        return np.frombuffer(bytes(out), np.uint8), np.array(source, dtype=np.int64)

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the place in ``text``."""
        data, source = self.mapped(text)
        end = len(text)
        if self.trim and len(data):
            space = data == 32
            keep = ~(space & np.r_[True, space[:-1]])
            if tail := TAIL.search(data.tobytes()):  # white space at the end goes, however it is written
                end, keep[tail.start() :] = int(source[tail.start()]), False
            data, source = data[keep], source[keep]
        if not len(data):
            return b"", np.array([0])
        mark = SPACE if self.escape else b" "
        lead = mark if self.dummy_prefix else b""
        sizes = np.where(data == 32, len(mark), 1)
        normal = lead + data.tobytes().replace(b" ", mark)
        return normal, np.concatenate([np.full(len(lead), source[0]), np.repeat(source, sizes), [end]])


def fields(message: bytes) -> Iterator[tuple[int, int | bytes, bytes]]:
    """Number, value and raw bytes of each field of a protocol-buffer message."""
    at = 0
    while at < len(message):
        start = at
        key, at = _varint(message, at)
        if key & 7 == 0:
            value, at = _varint(message, at)
        else:
            size, at = _varint(message, at) if key & 7 == 2 else ({1: 8, 5: 4}[key & 7], at)
            value, at = message[at : at + size], at + size
        yield key >> 3, value, message[start:at]


def _varint(message: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (message[at] & 127) << shift
        at, shift = at + 1, shift + 7
        if message[at - 1] < 128:
            return value, at


def _field(number: int, value: bytes) -> bytes:
    return bytes([number << 3 | 2, len(value)]) + value
