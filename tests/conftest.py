"""Shared fixtures: one local Spark session, the test-data folder, and a comparer
between Spark results and reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import pytest

from cambista.session import build_session

TABLES = ["instrument_list", "price_ticks", "price_bars", "snapshot_history", "rate_loads",
          "accounting_raw", "average_raw", "average_docs", "backfill_requests", "backfill_responses"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cambista-tests-")
    session = build_session("local[4]", shuffle_partitions=8, extra={
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def duckdb_rows(base: str, sql: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def rows_of(df, columns=None) -> list[tuple]:
    columns = columns or df.columns
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()), key=repr)


def assert_same(spark_df, base: str, sql: str):
    cols, expected = duckdb_rows(base, sql)
    got = rows_of(spark_df, cols)
    want = sorted((tuple(_norm(v) for v in row) for row in expected), key=repr)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\n got  {g}\n want {w}"
