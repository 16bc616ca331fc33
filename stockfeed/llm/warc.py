"""Web archives: writing pages as WARC records, and making whole-file gzip archives seekable.

Spark's text writer compresses each file as one gzip stream, which can only be read from its start.
``normalise`` inflates such a stream once, writes every record as a gzip member of its own, and
notes where each begins, so that any record can be read alone.

Archives are written by tasks through Arrow's file systems, which must know the scheme of the
folder. Each attempt of a task writes a file of its own; the index names only those of attempts that
succeeded, and readers go by the index.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockfeed.session import cut_lineage

#: Payloads shorter than this are stored each time.
LEAST_REVISIT = 100
DATE = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "archive string, offset long, length long, record_id string, record_type string, uri string"


def page_records(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", date: str = DATE
) -> DataFrame:
    """A column ``record`` with a WARC record for each row of ``pages``.

    Of equal payloads of at least ``LEAST_REVISIT`` bytes the page with the smallest id has the
    response; the others are revisits that refer to it. Rows that repeat an id and its payload are
    all responses, and pages without an id refer to one that has it. A null page is an empty one.
    """
    rows = pages.select(
        F.col(id_col).cast("string").alias("page"),
        F.col(id_col).cast("long").alias("id"),
        F.regexp_replace(F.col(url_col).cast("string"), r"[\x00-\x20]", "%20").alias("url"),
        F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"),
    ).withColumns({"digest": F.sha2(F.col("html").cast("binary"), 256), "size": F.octet_length("html")})
    first = rows.filter(F.col("size") >= LEAST_REVISIT).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("many"))
    # written first, so that Spark can split the rows of a very common payload in the join
    joined = rows.join(cut_lineage(first.filter("many > 1").drop("many"), "payloads"), "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))

    def name(page: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(page, F.lit("")), F.lit(":"), F.col("digest"), F.lit(">"))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    lines = [
        F.lit("WARC/1.1"),
        F.when(revisit, F.lit("WARC-Type: revisit")).otherwise(F.lit("WARC-Type: response")),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("page"))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name(F.col("first").cast("string")))),
        F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    ]
    return joined.select(F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), block, F.lit("\r\n\r\n")).alias("record"))


def write_archives(records: DataFrame, folder: str) -> None:
    """Write records to a new folder, each file one gzip stream."""
    # the writer ends every row with the line feed that is the last byte of a record
    ended = records.select(F.expr("substring(record, 1, length(record) - 1)"))
    ended.write.mode("errorifexists").option("compression", "gzip").text(folder)


def normalise(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Rewrite all archives of ``folder`` with a gzip member for each record; return their index.

    The archives go to ``out``/archives and the index, one row per record, to ``out``/index. A file is
    read as a stream, so its size does not matter; a record must fit the memory of a task.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path")

    def rewrite(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                archive = f"{out}/archives/{uuid.uuid4().hex}.warc.gz"
                system, place = _located(archive)
                system.create_dir(place.rpartition("/")[0])
                rows, offset = [], 0
                source, at = _located(path)
                with system.open_output_stream(place, compression=None) as sink:
                    with source.open_input_stream(at, compression=None) as raw, gzip.open(raw) as stream:
                        for head, block in read_stream(stream):
                            member = gzip.compress(head + block + b"\r\n\r\n", mtime=0)
                            sink.write(member)
                            named = headers(head)
                            rows.append((archive, offset, len(member), *map(named.get, ("warc-record-id", "warc-type", "warc-target-uri"))))
                            offset += len(member)
                if rows:
                    kinds = (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string())
                    columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in _INDEX.split(", ")])

    files.mapInArrow(rewrite, _INDEX).write.mode("errorifexists").parquet(f"{out}/index")
    return spark.read.schema(_INDEX).parquet(f"{out}/index")


def read_records(index: DataFrame) -> DataFrame:
    """The records that an index names: record_id, record_type, refers_to, uri and payload."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                found, opened, name = [], None, None
                for row in batch.slice(start, 500).to_pylist():
                    if row["archive"] != name:
                        name = row["archive"]
                        system, place = _located(name)
                        opened = system.open_input_file(place)
                    record = gzip.decompress(opened.read_at(row["length"], row["offset"]))
                    head, _, rest = record.partition(b"\r\n\r\n")
                    named = headers(head)
                    block = rest[: int(named["content-length"])]
                    found.append((*map(named.get, ("warc-record-id", "warc-type", "warc-refers-to", "warc-target-uri")), block.partition(b"\r\n\r\n")[2]))
                kinds = (*[pa.string()] * 4, pa.binary())
                columns = [pa.array(x, kind) for x, kind in zip(zip(*found, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["record_id", "record_type", "refers_to", "uri", "payload"])

    return index.mapInArrow(read, "record_id string, record_type string, refers_to string, uri string, payload binary")


def read_stream(stream: gzip.GzipFile) -> Iterator[tuple[bytes, bytes]]:
    """Header and block of each record of an inflated archive; the header ends with the blank line."""
    while line := stream.readline():
        if not line.strip():
            continue
        lines = [line]
        while lines[-1].strip():
            lines.append(stream.readline())
            if not lines[-1]:
                raise ValueError("the archive ends within the header of a record")
        head = b"".join(lines)
        size = int(headers(head)["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise ValueError("the archive ends within a record")
        yield head, block


def headers(head: bytes) -> dict[str, str]:
    """Fields of a record's header by their names in lower case."""
    pairs = (line.partition(b":") for line in head.split(b"\r\n")[1:] if line)
    return {name.decode().lower(): value.decode().strip() for name, _, value in pairs}


def _located(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """File system and place of a path as Spark writes it, with or without a scheme."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(path)
