"""Serving tables published as complete, immutable versions.

A table is a folder of version folders (``version-000001``, ...). A new
state is written in full to the next version folder; Spark's ``_SUCCESS``
marker, written last, makes it visible. Readers take the newest version that
carries the marker, so they never see a table missing or half written, and
a failed write leaves the previous version current. One writer per table is
assumed (the job that owns it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from newsrelay.sinks import paths

PREFIX = "version-"


def _versions(spark: SparkSession, table: str) -> list[tuple[int, bool]]:
    """(number, complete) of every version folder, oldest first."""
    found = []
    for name in paths.child_folders(spark, table):
        if name.startswith(PREFIX) and name[len(PREFIX):].isdigit():
            done = paths.exists(spark, f"{table.rstrip('/')}/{name}/_SUCCESS")
            found.append((int(name[len(PREFIX):]), done))
    return sorted(found)


def version_path(table: str, number: int) -> str:
    return f"{table.rstrip('/')}/{PREFIX}{number:06d}"


def current_version(spark: SparkSession, table: str) -> str | None:
    """Folder of the newest complete version, or None for a table never written."""
    done = [n for n, ok in _versions(spark, table) if ok]
    return version_path(table, done[-1]) if done else None


def publish(df: DataFrame, table: str, number: int | None = None) -> str:
    """Write ``df`` as a complete version of the table and return its folder.

    Without ``number`` the next free version is taken. With it the write is
    idempotent: a version already complete under that number is kept. No
    folder is ever overwritten: if an earlier, failed write left that number
    incomplete, the next free number is taken instead.
    """
    spark = df.sparkSession
    versions = _versions(spark, table)
    if number is not None and (number, True) in versions:
        return version_path(table, number)
    free = (versions[-1][0] + 1) if versions else 1
    if number is None or any(n == number for n, _ in versions):
        number = max(free, number or 0)
    target = version_path(table, number)
    df.write.mode("errorifexists").parquet(target)
    return target


def read_current(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The table's newest complete version; an empty table of ``schema`` if none exists."""
    path = current_version(spark, table)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
