"""Shared fixtures: one Spark session, the test data folders and a DuckDB oracle."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from tidemark.session import build_session

FEED_TABLES = ["feeds", "fetch_runs", "raw_pages", "fetch_attempts", "current_values", "schema_contract"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Tests run without a cluster-wide checkpoint folder, so they name their own.
    work = str(tmp_path_factory.mktemp("work"))
    session = build_session("local[4]", shuffle_partitions=8, app="tidemark-tests", checkpoint_dir=work)
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_dir) -> str:
    return f"{data_dir}/sf0.01"


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same_bag(left: list[tuple], right: list[tuple]):
    """Both row lists hold the same rows with the same multiplicities."""
    a, b = sorted(left, key=_key), sorted(right, key=_key)
    if a != b:
        only_a = [r for r in a if r not in b][:5]
        only_b = [r for r in b if r not in a][:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only left: {only_a}; only right: {only_b}")
