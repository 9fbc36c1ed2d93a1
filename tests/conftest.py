"""Shared fixtures: one local Spark session and the data folders."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import pytest
from pyspark.sql import Row

from geopulse.session import build_session

SCALES = ("sf0.001", "sf0.01", "sf0.1")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="geopulse-tests", shuffle_partitions=8)
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="geopulse-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(data_root(), "sf0.1")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder")
    return path


def normalize(value):
    """A comparable, hashable form of a result cell from Spark or DuckDB."""
    if isinstance(value, Row):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, decimal.Decimal):
        return str(value.normalize()) if value == value.to_integral() else format(value.normalize(), "f")
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    return value


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=repr)


def rows_of_duckdb(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{name}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = sorted((tuple(normalize(v) for v in r) for r in cur.fetchall()), key=repr)
    return cols, rows
