"""Session settings shared by every job.

All times in the article data are UTC, so jobs pin the session time zone
before they build a plan: day, hour and window boundaries, and the text
form of timestamps, depend on it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # JSON objects may repeat a member name (valid JSON); the last one wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on (UTC clock, JSON parsing, adaptive execution)."""
    for key, value in UTC_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "newsrelay", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster, pass no master and let spark-submit decide; size
    ``shuffle_partitions`` so one shuffle partition holds roughly 128-256 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in UTC_SETTINGS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and written tables.

    A cluster names it in ``spark.checkpoint.dir``; every executor must be
    able to reach it. Only a local-mode session without the setting (as in
    tests) gets a fresh local folder, recorded in the session; on a cluster
    a missing setting is an error, never a machine-local folder.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        jsc_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jsc_dir.isDefined():
            current = jsc_dir.get()
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        current = tempfile.mkdtemp(prefix="newsrelay-")
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def staged(df, purpose: str):
    """Write ``df`` to a new folder under the shared folder and read it back.

    Used where a job reads one intermediate result several times: the
    written table cuts the lineage (a lost executor re-reads files instead
    of recomputing upstream shuffles) and, unlike a cache, holds no memory
    after the job.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


__all__ = ["use_utc", "build_session", "shared_dir", "fresh_dir", "staged"]
