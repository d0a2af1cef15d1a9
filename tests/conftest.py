"""Shared fixtures: a local Spark session, the test-data folders and a DuckDB comparer."""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "app_event_feed", "order_facts", "products", "shoppers", "shopper_cdc", "shopper_dim", "staff",
    "departments", "territories", "ship_modes", "logins", "landing_lines",
]


def data_dir(name: str) -> str:
    """A folder below TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd); the test is skipped without it."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables below TEST_DATA_DIR")
    return path


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tablekit-tests-")
    session = (SparkSession.builder.master("local[4]").appName("tablekit-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """In-process DuckDB with every table registered as a view under its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, int):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def rows_of_spark(df):
    return sorted([tuple(_norm(v) for v in r) for r in df.collect()], key=_key)


def rows_of_duck(con, sql):
    return sorted([tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()], key=_key)


def assert_same_rows(got, want):
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w), f"width {g} vs {w}"
        for a, b in zip(g, w):
            assert _close(a, b), f"{g} != {w}"


def compare_with_sql(spark_df, base: str, sql: str):
    """The Spark result equals the DuckDB result of ``sql`` as a multiset (floats within 1e-9)."""
    con = duck(base)
    assert_same_rows(rows_of_spark(spark_df), rows_of_duck(con, sql))
