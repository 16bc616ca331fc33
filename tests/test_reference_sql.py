"""Named queries against their reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import duckdb
import pytest

from stockfeed.jobs import queries as q
from stockfeed.jobs.reference_sql import REFERENCE_SQL

TABLES = ("json_captures", "html_captures", "dealer_rows", "allowed_domains")


def _duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _plain(v):
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    return v


def _norm(rows):
    return sorted((tuple(_plain(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_query_equals_reference_sql(spark, data_root, name, scale):
    data_dir = os.path.join(data_root, scale)
    df = getattr(q, name)(spark, data_dir)
    cols, want = _duck(data_dir, REFERENCE_SQL[name])
    assert cols == df.columns
    got = [tuple(r) for r in df.collect()]
    assert _norm(got) == _norm(want)
