"""Filesystem questions a job asks of the shared storage, through Hadoop's FileSystem.

Works for any store the cluster's Hadoop configuration can reach (HDFS,
object stores, local files in tests).
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside ``path`` (none if it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def total_bytes(spark: SparkSession, path: str) -> int:
    fs, hpath = _fs(spark, path)
    return fs.getContentSummary(hpath).getLength()


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a new file; an existing one is an error."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(data))
    finally:
        out.close()
