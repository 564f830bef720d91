"""Shared fixtures: a local session and a DuckDB comparison helper.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
import time

import duckdb
import pytest
from pyspark.sql import SparkSession

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ["feed_messages", "landing_files", "processed_ledger", "article_store",
          "topic_labels", "label_files", "archive_files", "dump_files", "stop_words", "embeddings"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("newsrelay-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="newsrelay-test-"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folder():
    return data_dir("sf0.01")


def duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(value):
    if isinstance(value, float):
        return round(value, 6) if not math.isnan(value) else "NaN"
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, bytes | bytearray | memoryview):
        return bytes(value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), repr(v)) for v in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def assert_same_rows(df, folder: str, sql: str) -> int:
    got = rows_of(df)
    want = sorted((tuple(_norm(v) for v in r) for r in duck(folder, sql)), key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"\n got: {a}\nwant: {b}"
    return len(got)
