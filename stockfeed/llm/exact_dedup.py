"""Exact duplicates by grace hashing: hash-partitioned records, compared by their complete content.

Every task first merges equal contents among the rows it reads, so a text that fills a third of a
table reaches the shuffle once per task. Spark then partitions the merged records by hash. Within
a partition the records go into an open-addressing table; when the table outgrows its budget they
are split over spill files by further bits of the hash, and each file is treated likewise.
"""

from __future__ import annotations

import hashlib
import os
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of content that a table holds before its records are spilled.
TABLE_BYTES = 64 << 20
FANOUT = 16
_ROW_BYTES = 200
_GROUP = "digest binary, content binary, keep_id long, group_size long"

#: digest and content, the largest id, and the number of documents.
Record = list


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", table_bytes: int = TABLE_BYTES
) -> DataFrame:
    """One row per row of ``docs``: id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they are identical after lower-casing A-Z; null counts as empty. The
    largest id of equal texts is kept. Rows without an id count in group_size and are kept only if
    no row of their group has an id; rows that repeat both id and text are all marked alike.
    text_sha256 is that of the lower-cased text. Other columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ContentTable()
        for batch in batches:
            for doc, content in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                content = (content or b"").lower()
                table.add([hashlib.sha256(content).digest(), content, doc, 1])
                if table.bytes > table_bytes:
                    yield from _batches(table.records)
                    table = ContentTable()
        yield from _batches(table.records)

    def group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = ([*row.values()] for batch in batches for row in batch.to_pylist())
        for found in _chunked(grace_groups(records, table_bytes)):
            yield from _batches(found, content=False)

    groups = rows.mapInArrow(merge, _GROUP).repartition("digest").mapInArrow(group, _GROUP)
    keyed = rows.mapInArrow(_digests, "id long, digest binary")
    return keyed.join(groups.drop("content"), "digest").select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


class ContentTable:
    """Open-addressing table of records; those with the same complete content are merged."""

    def __init__(self) -> None:
        self.slots = [-1] * 1024
        self.records: list[Record] = []
        self.bytes = 0

    def _slot(self, digest: bytes, content: bytes) -> int:
        """The slot that holds this content, or the free one where it belongs."""
        last = len(self.slots) - 1
        at = int.from_bytes(digest[:8], "little") & last
        while (row := self.slots[at]) >= 0 and self.records[row][1] != content:
            at = (at + 1) & last
        return at

    def add(self, record: Record) -> None:
        at = self._slot(record[0], record[1])
        if self.slots[at] >= 0:
            held = self.records[self.slots[at]]
            held[2] = max((x for x in (held[2], record[2]) if x is not None), default=None)
            held[3] += record[3]
            return
        self.slots[at] = len(self.records)
        self.records.append(record)
        self.bytes += len(record[1]) + _ROW_BYTES
        if 2 * len(self.records) > len(self.slots):
            self.slots = [-1] * (4 * len(self.slots))
            for i, (digest, content, *_) in enumerate(self.records):
                self.slots[self._slot(digest, content)] = i


def grace_groups(records: Iterable[Record], table_bytes: int, level: int = 0) -> Iterator[Record]:
    """Merge records of equal content with about ``table_bytes`` of memory, whatever their number."""
    table, records = ContentTable(), iter(records)
    for record in records:
        table.add(record)
        if table.bytes > table_bytes and len(table.records) > 1:
            break
    else:
        yield from table.records
        return
    with tempfile.TemporaryDirectory(prefix="grace-") as folder:
        paths = [os.path.join(folder, str(i)) for i in range(FANOUT)]
        files = [open(path, "wb") for path in paths]
        for source in (table.records, records):
            for record in source:
                pickle.dump(record, files[_bucket(record[0], level)])
            table = None
        for file in files:
            file.close()
        for path in paths:
            yield from grace_groups(_spilled(path), table_bytes, level + 1)


def _bucket(digest: bytes, level: int) -> int:
    """Four bits of the digest that neither the slots nor the levels above use."""
    return int.from_bytes(digest[8:], "little") >> (4 * level) & (FANOUT - 1)


def _spilled(path: str) -> Iterator[Record]:
    with open(path, "rb") as file:
        while file.peek(1):
            yield pickle.load(file)


def _chunked(records: Iterable[Record], rows: int = 4096) -> Iterator[list[Record]]:
    held: list[Record] = []
    for record in records:
        held.append(record)
        if len(held) == rows:
            yield held
            held = []
    yield held


def _batches(records: list[Record], content: bool = True, most: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Records as batches of bounded size."""
    start = held = 0
    for i, record in enumerate(records, 1):
        held += len(record[1])
        if held > most or i == len(records):
            digests, contents, ids, sizes = zip(*records[start:i], strict=True)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(digests, pa.binary()),
                    pa.array(contents if content else [None] * len(ids), pa.binary()),
                    pa.array(ids, pa.int64()),
                    pa.array(sizes, pa.int64()),
                ],
                ["digest", "content", "keep_id", "group_size"],
            )
            start, held = i, 0


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [hashlib.sha256((x or b"").lower()).digest() for x in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(digests, pa.binary())], ["id", "digest"])
