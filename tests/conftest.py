"""Shared fixtures: one local Spark session, table folders and a DuckDB oracle."""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest

from cirrus.session import local_session

TABLES = [
    "towers", "corpus_lines", "bench_runs", "tool_log", "transfers",
    "measurements", "node_history", "deployments", "replies",
]


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores="4", shuffle_partitions=8, app="cirrus-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cirrus-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def mid_dir(request) -> str:
    """Mid-size tables, and a small copy with nulls, repeated rows and repeated keys."""
    return data_dir(request.param)


def oracle(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _plain(value):
    if isinstance(value, Decimal):
        return float(value)
    if getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def _sort_key(row, digits: int):
    key = []
    for v in row:
        if isinstance(v, float):
            v = "nan" if math.isnan(v) else round(v, digits)
        key.append((v is None, str(type(v)), v if v is not None else 0))
    return tuple(key)


def normalize(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_plain(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: _sort_key(r, digits))


def assert_same_rows(spark_rows, oracle_rows, digits: int = 6):
    left = normalize([tuple(r) for r in spark_rows], digits)
    right = normalize(oracle_rows, digits)
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    for a, b in zip(left, right):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if math.isnan(x) or math.isnan(y):
                    assert math.isnan(x) and math.isnan(y), (a, b)
                else:
                    assert math.isclose(x, y, rel_tol=1e-9, abs_tol=10 ** -digits), (a, b)
            else:
                assert x == y, (a, b)
