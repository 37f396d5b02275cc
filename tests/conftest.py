"""Shared fixtures: one local Spark session per test run, and DuckDB comparisons.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table folders is
taken from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime
import math
import os
import tempfile
import time

os.environ["TZ"] = "UTC"
time.tzset()

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables(scale: str) -> str:
    return os.path.join(data_dir(), scale)


# One scratch folder per test process, whichever conftest asks for it.
_SCRATCH = tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def scratch():
    return _SCRATCH


@pytest.fixture(scope="session")
def spark(scratch):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("activitylake-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.activitylake.root", os.path.join(scratch, "workspace"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _cell(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _cell(x)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _cell(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    return v


def normalised(rows) -> list:
    return sorted((tuple(_cell(v) for v in r) for r in rows), key=repr)


def spark_rows(df) -> list:
    return normalised(tuple(r) for r in df.collect())


def duck_rows(sql: str, scale_dir: str, tables_used: list[str]) -> tuple[list, list[str]]:
    import duckdb

    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in tables_used:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{scale_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return normalised(rel.fetchall()), list(rel.columns)


def assert_same_rows(df, sql: str, scale_dir: str, tables_used: list[str]) -> None:
    got = spark_rows(df)
    expected, columns = duck_rows(sql, scale_dir, tables_used)
    assert len(df.columns) == len(columns), (df.columns, columns)
    if got != expected:
        extra = [r for r in got if r not in expected][:3]
        missing = [r for r in expected if r not in got][:3]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; extra {extra}; missing {missing}"
        )
