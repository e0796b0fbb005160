"""Shared fixtures: one local Spark session and helpers to check results against SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["meals", "meal_orders", "meal_stock", "product_info", "product_finance",
          "product_reviews", "product_traffic", "product_brands", "part_sales",
          "product_emissions", "olympic_entries", "game_sales", "game_reviews", "customer", "orders",
          "documents", "businesses", "countries", "companies", "nation", "region", "lineitem", "part", "supplier"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def data_dirs() -> dict[str, str]:
    root = data_root()
    dirs = {name: os.path.join(root, name) for name in ("sf0.001", "sf0.01", "sf0.1")}
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(root, "odd")):
        odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        dirs["odd"] = odd
    return dirs


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="sparkfolio-tests-")
    session = (SparkSession.builder.master("local[4]")
               .appName("sparkfolio-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", os.path.join(scratch, "shared"))
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "shared"))
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="sparkfolio-case-")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        f = float(v)
        if math.isnan(f):
            return ("nan",)
        return ("n", f)
    if isinstance(v, dt.datetime):
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return ("s", str(v))


def _close(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is b
    if a[0] == "n" and b[0] == "n":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9)
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same(df, con, sql, ordered: bool = False, rel: float = 1e-9):
    """The DataFrame and the SQL give the same columns and the same rows."""
    cols_sql = [d[0] for d in con.execute(sql).description]
    assert df.columns == cols_sql, (df.columns, cols_sql)
    got, want = rows_of_spark(df), rows_of_sql(con, sql)
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got, want):
        assert all(_close(x, y, rel) for x, y in zip(g, w)), (g, w)


def make_df(spark, rows, schema):
    """A small DataFrame built by a test (values are made up for the test)."""
    return spark.createDataFrame(rows, schema)


def sql_cases(module, pairs, dirs=("sf0.001", "odd")):
    """(data folder key, query name, function, sql) combinations for parametrized tests."""
    return [(d, name, getattr(module, name), getattr(module, sql)) for d in dirs
            for name, sql in pairs]
