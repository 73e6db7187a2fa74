"""Every job that has a DuckDB statement returns the same rows as DuckDB over
the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pytest

from shelfwise import jobs
from shelfwise.sql import oracle_statements
from shelfwise.streaming import feed

STATEMENTS = oracle_statements()
TABLES = ["transactions_raw", "pos_export", "pos_feed"]


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_duckdb(spark, sf001, duck, name):
    expected = duck.execute(STATEMENTS[name])
    columns = [d[0] for d in expected.description]
    want = _rows(expected.fetchall())
    job = getattr(jobs, name, None) or getattr(feed, name)
    got_df = job(spark, sf001)
    assert got_df.columns == columns
    got = _rows(tuple(r) for r in got_df.collect())
    assert len(got) == len(want)
    assert got == want
