"""Dealer CSV files, in the layouts and encodings that the dealers' exports have."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Column of each header name.
HEADER_COLUMNS = {
    "url": "url",
    "dealer_name": "dealer_name",
    "name": "dealer_name",
    "fb_page_id": "fb_page_id",
    "Make": "make",
    "mileage.unit": "mileage_unit",
    "body_style": "body_style",
    "drivetrain": "drivetrain",
    "availability": "availability",
    "latitude": "latitude",
    "longitude": "longitude",
    "Address": "address",
}
CELLS = list(dict.fromkeys(HEADER_COLUMNS.values()))
ENCODINGS = {"jaguar": "latin-1", "landrover": "latin-1", "mercedes": "utf-8-sig", "autosports": "latin-1"}


def read_dealer_files(spark: SparkSession, paths: Mapping[str, str], encodings: Mapping[str, str] = ENCODINGS) -> DataFrame:
    """dealer_file, line_no and the cells, as text, of every record of the named files.

    ``paths`` gives the file, or folder of files, of each dealer file name. Cells go by header name and
    keep their text. An empty cell is ''; a cell that a short line leaves off, and a column that the
    file lacks, are NULL. line_no is the record's number in its file, the header being 1; empty lines
    are no records. Dealer files are small, so a task reads a whole one.
    """
    schema = "line_no int, " + ", ".join(f"{c} string" for c in CELLS)
    files = [
        spark.read.format("binaryFile").load(path).select("content")
        .mapInArrow(_reader(encodings[name]), schema)
        .select(F.lit(name).alias("dealer_file"), "*")
        for name, path in paths.items()
    ]
    return reduce(DataFrame.unionByName, files)


def records(text: str) -> Iterator[dict]:
    """The records of a file's text: line_no and the cells that each has."""
    csv.field_size_limit(max(csv.field_size_limit(), len(text)))
    lines = (line for line in csv.reader(io.StringIO(text, newline="")) if line)
    columns = [HEADER_COLUMNS.get(name) for name in next(lines, [])]
    for line_no, line in enumerate(lines, 2):
        yield {"line_no": line_no} | {c: cell for c, cell in zip(columns, line) if c}


def _reader(encoding: str):
    schema = pa.schema([("line_no", pa.int32()), *((c, pa.string()) for c in CELLS)])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                yield pa.RecordBatch.from_pylist(list(records(content.as_py().decode(encoding, "replace"))), schema)

    return read
