"""Per-dealer CSV feeds, the image manifest and the quarantine table.

A rerun replaces exactly the feeds of the dealers present in its input and leaves the others in place.
Each dealer's rows land in one file; ``files_per_dealer`` > 1 spreads them over several part files in its folder.

On a local or mounted folder Hadoop starts two processes for each file, to set its permissions. With many
dealers that takes far longer than the rows do, so tasks write such files themselves, and several tasks write a large file together,
each from where its lines begin. Large files are read in parts, too. On other
file systems, and with several files for each dealer, feeds are one Spark write with dynamic partition overwrite.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockfeed.schemas import FEED_COLUMNS

DEALER_DIR = "dealer"

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

_HEADER = ",".join(FEED_COLUMNS)
_FILE = "part-0.csv"
# About as much of a file as one task writes or reads.
PART_BYTES = 64 * 2**20

FEED_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in FEED_COLUMNS])


def feed_rows(listings: DataFrame) -> DataFrame:
    """The 30 feed columns as text; a list of comments is joined with ','."""
    cols = []
    for c in FEED_COLUMNS:
        if c == "comments" and isinstance(listings.schema[c].dataType, T.ArrayType):
            cols.append(F.array_join(F.col(c), ",").alias(c))
        else:
            cols.append(F.col(c).cast("string").alias(c))
    return listings.select(*cols)


def write_dealer_feeds(listings: DataFrame, path: str, files_per_dealer: int = 1) -> None:
    """Write one CSV feed per dealer under ``path``; rows with NULL dealer_name are skipped."""
    rows = feed_rows(listings.filter(F.col("dealer_name").isNotNull())).withColumn(
        DEALER_DIR, F.col("dealer_name")
    )
    folder = _mounted_folder(listings.sparkSession, path)
    if files_per_dealer == 1 and folder:
        _write_files(rows.select(DEALER_DIR, F.to_csv(F.struct(*FEED_COLUMNS), _CSV_OPTIONS).alias("line")), folder)
        return
    if files_per_dealer > 1:
        salt = F.pmod(F.xxhash64(*FEED_COLUMNS), F.lit(files_per_dealer))
        rows = rows.repartition(DEALER_DIR, salt)
    else:
        rows = rows.repartition(DEALER_DIR)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**_CSV_OPTIONS)
        .partitionBy(DEALER_DIR)
        .csv(path)
    )


def empty_dealer_feeds(dealers: DataFrame, path: str) -> None:
    """Leave only the header in the feeds of dealers (dealer_name) that have no listing any more."""
    names = dealers.select(F.col("dealer_name").alias(DEALER_DIR)).distinct()
    if folder := _mounted_folder(dealers.sparkSession, path):
        _write_files(names.withColumn("line", F.lit(None).cast("string")), folder)
        return
    names.withColumn("value", F.lit(_HEADER)).repartition(DEALER_DIR).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy(DEALER_DIR).text(path)


def _mounted_folder(spark: SparkSession, path: str) -> str | None:
    """The folder as Python opens it, made if missing; None when it isn't on a local or mounted file system."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if system.getUri().getScheme() != "file":
        return None
    system.mkdirs(place)
    return system.makeQualified(place).toUri().getPath()


def _write_files(lines: DataFrame, folder: str) -> None:
    """Write the CSV lines (``line``, NULL for none) of each dealer to its file, as a whole or not at all.

    Files of other names that a dealer's folder has from an earlier write keep their header alone.
    """
    lines, starts = _parted(lines)
    run = uuid.uuid4().hex
    large = {dealer: f"{_place(folder, dealer)}/.{_FILE}.{run}" for dealer, _ in starts}
    for path in large.values():
        _new_file(path, ())

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = 0
        for (dealer, part), found in groupby(_rows(batches), itemgetter(0, 1)):
            texts = (line for _, _, line in found if line is not None)
            if dealer in large:
                with open(large[dealer], "r+b") as file:
                    file.seek(starts[dealer, part])
                    file.writelines(f"{line}\n".encode() for line in texts)
            else:
                _put(_place(folder, dealer), texts)
            files += 1
        yield pa.RecordBatch.from_pydict({"files": [files]})

    # in the order of the lines, so that a task that is run again writes the same bytes
    dealt = lines.repartition(DEALER_DIR, "part").sortWithinPartitions(DEALER_DIR, "part", "line")
    dealt.mapInArrow(write, "files long").agg(F.sum("files")).collect()
    for path in large.values():
        os.replace(path, f"{os.path.dirname(path)}/{_FILE}")
        _empty_others(os.path.dirname(path))


def _parted(lines: DataFrame) -> tuple[DataFrame, dict[tuple[str, int], int]]:
    """The lines with the ``part`` of the file they belong to, and where each part of a large file starts.

    Only sizes of large files come to the driver, one for each PART_BYTES.
    """
    size = F.sum(F.octet_length("line") + 1)
    large = lines.groupBy(DEALER_DIR).agg(F.ceil(size / PART_BYTES).alias("parts")).filter("parts > 1").collect()
    if not large:
        return lines.select(DEALER_DIR, F.lit(0).alias("part"), "line"), {}
    parts = lines.sparkSession.createDataFrame(large, f"{DEALER_DIR} string, parts long")
    part = F.coalesce(F.pmod(F.xxhash64("line"), F.col("parts")), F.lit(0)).cast("int").alias("part")
    parted = lines.join(F.broadcast(parts), DEALER_DIR, "left").select(DEALER_DIR, part, "line")
    sizes = parted.join(F.broadcast(parts), DEALER_DIR, "left_semi").groupBy(DEALER_DIR, "part").agg(size.alias("bytes"))
    starts = {}
    for dealer, found in groupby(sorted(sizes.collect()), itemgetter(0)):
        at = len(_HEADER) + 1
        for _, number, length in found:
            starts[dealer, number] = at
            at += length
    return parted, starts


def _rows(batches: Iterable[pa.RecordBatch], at_once: int = 1_000) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, at_once):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, at_once).columns))


def _place(folder: str, dealer: str) -> str:
    place = f"{folder}/{DEALER_DIR}={_escaped(dealer)}"
    os.makedirs(place, exist_ok=True)
    return place


def _put(place: str, lines: Iterable[str]) -> None:
    _replace(f"{place}/{_FILE}", lines)
    _empty_others(place)


def _empty_others(place: str) -> None:
    for name in os.listdir(place):
        if name != _FILE and name[0] not in "._":
            _replace(f"{place}/{name}", ())


def _replace(path: str, lines: Iterable[str]) -> None:
    folder, name = os.path.split(path)
    part = f"{folder}/.{name}.{uuid.uuid4().hex}"
    _new_file(part, lines)
    os.replace(part, path)


def _new_file(path: str, lines: Iterable[str]) -> None:
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(f"{_HEADER}\n")
        file.writelines(f"{line}\n" for line in lines)


def _escaped(value: str) -> str:
    """A partition value as Spark writes it in the name of its folder."""
    return re.sub(r"""[\x01-\x1F\x7F"#%'*/:=?\\{\[\]^]""", lambda c: f"%{ord(c[0]):02X}", value) or "__HIVE_DEFAULT_PARTITION__"


def read_dealer_feeds(spark: SparkSession, path: str) -> DataFrame:
    """Read the feeds back as text rows (30 columns) plus the dealer folder value."""
    feeds = (
        spark.read.options(**_CSV_OPTIONS)
        .option("multiLine", "true")
        .schema(T.StructType(FEED_SCHEMA.fields + [T.StructField(DEALER_DIR, T.StringType())]))
        .csv(path)
    )
    # Spark reads a file whose cells may have line breaks in one task
    files = spark.read.format("binaryFile").schema(
        f"path string, modificationTime timestamp, length long, content binary, {DEALER_DIR} string").load(path)
    large = files.filter(F.col("path").startswith("file:") & (F.col("length") > 2 * PART_BYTES)).select(DEALER_DIR).distinct()
    dealers = [r[0] for r in large.collect()]
    if not dealers:
        return feeds
    of_large = F.coalesce(F.col(DEALER_DIR).isin(dealers), F.lit(False))
    return feeds.filter(~of_large).unionByName(_read_in_parts(files.filter(of_large)))


def _read_in_parts(files: DataFrame) -> DataFrame:
    """The rows of CSV files on a local or mounted file system, each file read by several tasks."""
    spark = files.sparkSession
    found = files.select(DEALER_DIR, "path", "length").collect()
    parts = [
        (dealer, re.sub("^file:/+", "/", path), start, min(start + PART_BYTES, length))
        for dealer, path, length in found for start in range(0, length, PART_BYTES)
    ]
    part = f"{DEALER_DIR} string, path string, start long, end long"

    def spread(rows: list[tuple], schema: str) -> DataFrame:
        return spark.createDataFrame(spark.sparkContext.parallelize(rows, len(rows)), schema)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, path, start, end in _rows(batches):
            yield pa.RecordBatch.from_pydict({"path": [path], "start": [start], "quotes": [_quotes(path, start, end)]})

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dealer, path, start, end, quoted in _rows(batches):
            records = _records(path, start, end, quoted)
            while some := list(islice(records, 1_000)):
                yield pa.RecordBatch.from_pydict({DEALER_DIR: [dealer] * len(some), "record": some})

    # a part starts within a quoted cell if an odd number of quotes comes before it
    quotes = {(r.path, r.start): r.quotes for r in spread(parts, part).mapInArrow(count, "path string, start long, quotes long").collect()}
    before = {
        (path, start): sum(quotes[path, s] for s in range(0, start, PART_BYTES)) % 2 == 1 for _, path, start, _ in parts
    }
    records = spread([(*p, before[p[1], p[2]]) for p in parts], f"{part}, quoted boolean").mapInArrow(
        read, f"{DEALER_DIR} string, record string")
    cells = F.from_csv("record", ", ".join(f"`{c}` string" for c in FEED_COLUMNS), _CSV_OPTIONS | {"header": "false"})
    return records.select(cells.alias("r"), DEALER_DIR).select("r.*", DEALER_DIR)


def _quotes(path: str, start: int, end: int) -> int:
    with open(path, "rb") as file:
        file.seek(start)
        return sum(file.read(min(2**20, end - at)).count(b'"') for at in range(start, end, 2**20))


def _records(path: str, start: int, end: int, quoted: bool) -> Iterator[str]:
    """The records that begin from ``start`` to before ``end``, without the header; cells may have line breaks."""
    with open(path, "rb") as file:
        file.seek(max(start - 1, 0))
        wanted = start > 0 and file.read(1) == b"\n" and not quoted  # else the first record is the header or begins earlier
        record, at = [], start
        for line in file:
            if wanted and not record and at >= end:
                return
            record.append(line)
            at += len(line)
            quoted ^= line.count(b'"') % 2 == 1
            if not quoted:
                if wanted:
                    yield b"".join(record)[:-1].decode()
                wanted, record = True, []


def image_manifest(listings: DataFrame, *more: str) -> DataFrame:
    """One row per (listing row, image URL): index, URL and stored file name, and columns of the listing after ``more``."""
    return listings.select(
        *more, "source", "vehicle_id", F.posexplode("image_urls").alias("idx", "image_url")
    ).select(
        *more,
        "source",
        "vehicle_id",
        "image_url",
        F.concat(F.coalesce(F.col("vehicle_id"), F.lit("None")), F.lit("_"), F.col("idx").cast("string"),
                 F.lit(".jpg")).alias("file_name"),
        F.col("idx").cast("int").alias("idx"),
    )


def write_image_manifest(listings: DataFrame, path: str) -> None:
    image_manifest(listings).write.mode("overwrite").parquet(path)


def write_quarantine(quarantine: DataFrame, path: str) -> None:
    quarantine.write.mode("overwrite").parquet(path)
