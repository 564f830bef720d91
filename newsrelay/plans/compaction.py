"""Incremental compaction of the landing zone into batches, with a processed ledger.

The archiver lands one entry per message (a folder ``file_name=<name>``
holding a headed ``|||`` CSV file). A compaction run lists the entries,
keeps those the ledger has not marked, reads the readable ones in one scan,
writes them as a new batch folder and only then appends their names to the
ledger under a new batch id. A rerun with nothing new writes nothing; input
files are never touched; entries that yield no row are skipped, reported
and left unmarked, so a later run retries them. So is an entry of which any
row does not parse.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsrelay.schemas import ARTICLE_FIELDS, LEDGER_SCHEMA
from newsrelay.sinks import paths
from newsrelay.sinks.csv import ARCHIVE_SEPARATOR, dialect, unescape_text
from newsrelay.streaming.jobs import ARCHIVE_SCHEMA

# An entry, and the message in it where the archiver gave each its own folder.
ENTRY_PATTERN = r"/file_name=([^/]+)/(?:message=([^/]+)/)?[^/]+$"

# The CSV parser allocates this much for every file; by default it takes a million, far more than an article.
BUFFER_CHARACTERS = 1 << 14
# Bytes of landed files that one task reads, if there are enough for every core.
TASK_BYTES = 128 << 20
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass
class CompactionRun:
    batch_id: int | None
    batch: DataFrame
    skipped: DataFrame


def scan_tasks(spark: SparkSession) -> int:
    """Tasks for a scan of many small files."""
    return 4 * spark.sparkContext.defaultParallelism


def limit_listing_tasks(spark: SparkSession) -> None:
    """List folders with a few tasks for each core, unless the session has a limit of its own.

    By default every folder is a task up to ten thousand, and starting it takes far longer than listing one entry.
    """
    if spark.conf.get(LISTING_TASKS, None) in (None, "10000"):
        spark.conf.set(LISTING_TASKS, str(scan_tasks(spark)))


def list_entries(spark: SparkSession, landing: str) -> DataFrame:
    """One row per landed file: entry name, path and size (file contents are not read)."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(landing).select("path", "length"))
    return files.select(F.regexp_extract("path", ENTRY_PATTERN, 1).alias("file_name"),
                        F.regexp_extract("path", ENTRY_PATTERN, 2).alias("message"),
                        "path", "length").where(F.col("file_name") != "").coalesce(scan_tasks(spark))


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The processed ledger; a missing ledger counts as empty."""
    schema = T.StructType([*LEDGER_SCHEMA.fields, T.StructField("message", T.StringType())])
    if not paths.exists(spark, ledger):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(ledger)


def unmarked(entries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Messages of entries that the ledger has not marked; a mark without a message is for the whole entry."""
    marks = ledger.select(F.col("file_name").alias("marked_name"), F.col("message").alias("marked_message"))
    return entries.join(marks, (F.col("file_name") == F.col("marked_name"))
                        & (F.col("marked_message").isNull() | (F.col("message") == F.col("marked_message"))),
                        "left_anti")


def read_entries(spark: SparkSession, paths: str | list[str], tasks: int) -> DataFrame:
    """Rows of landed files with their entry name and message; ``malformed`` holds a row that does not parse.

    ``paths`` are files, or the folder of a whole landing zone. By itself the
    scan would start a task for every few dozen files, however small.
    """
    schema = T.StructType([*ARCHIVE_SCHEMA.fields, T.StructField("malformed", T.StringType())])
    reader = (spark.read.schema(schema).options(**dialect(ARCHIVE_SEPARATOR)).option("multiLine", "true")
              .option("recursiveFileLookup", "true").option("inputBufferSize", str(BUFFER_CHARACTERS))
              .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "malformed"))
    file = F.col("_metadata.file_path")
    rows = reader.csv(paths).select(F.regexp_extract(file, ENTRY_PATTERN, 1).alias("file_name"),
                                    F.regexp_extract(file, ENTRY_PATTERN, 2).alias("message"),
                                    *schema.fieldNames()).coalesce(tasks)
    return unescape_text(rows, ARTICLE_FIELDS)


def _last_batch_folder(spark: SparkSession, batches: str) -> int:
    """Highest batch id with a folder, also one a failed run wrote but never marked.

    New batches take a higher id, so a leftover folder is never overwritten;
    its files are still unmarked and are merged again.
    """
    ids = [int(name[len("batch_id="):]) for name in paths.child_folders(spark, batches)
           if name.startswith("batch_id=") and name[len("batch_id="):].isdigit()]
    return max(ids, default=0)


BATCH_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), *ARCHIVE_SCHEMA.fields])
MESSAGE = T.StructField("message", T.StringType())


def compact_new_files(spark: SparkSession, landing: str, ledger: str, batches: str,
                      now: dt.datetime | None = None) -> CompactionRun:
    """Merge unmarked readable landing entries into one new batch and mark them done."""
    batches = batches.rstrip("/")
    limit_listing_tasks(spark)
    entries = list_entries(spark, landing).persist()
    marked = read_ledger(spark, ledger)
    new = unmarked(entries, marked)
    new_names = new.select("file_name", "message").distinct()
    size, new_size = (part.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0] for part in (entries, new))
    rows = read = None
    if new_size:
        tasks = max(scan_tasks(spark), new_size // TASK_BYTES)
        if 2 * new_size >= size:
            # Reading the others in vain takes less time than handing over a long list of paths.
            read = read_entries(spark, landing, tasks).join(new_names, ["file_name", "message"], "left_semi")
        else:
            files = [r["path"] for r in new.where(F.col("length") > 0).select("path").collect()]
            read = read_entries(spark, files, tasks)
        # An entry with a row that does not parse stays out as a whole, so that it is reported and tried again.
        read = read.persist()
        broken = read.where("malformed is not null").select("file_name", "message").distinct()
        rows = read.join(broken, ["file_name", "message"], "left_anti").drop("malformed").persist()
    if rows is None or rows.isEmpty():
        if rows is not None:
            rows.unpersist()
            read.unpersist()
        entries.unpersist()
        return CompactionRun(None, spark.createDataFrame([], BATCH_SCHEMA), new_names)
    batch_id = max(marked.agg(F.max("batch_id")).first()[0] or 0,
                   _last_batch_folder(spark, batches)) + 1
    target = f"{batches}/batch_id={batch_id}"
    rows.write.mode("errorifexists").parquet(target)
    rows.unpersist()
    read.unpersist()
    batch = spark.read.schema(BATCH_SCHEMA).parquet(target)
    merged = (spark.read.schema(T.StructType([*BATCH_SCHEMA.fields, MESSAGE])).parquet(target)
              .select("file_name", "message").distinct())
    stamp = F.lit(now).cast("timestamp") if now else F.current_timestamp()
    (merged.select("file_name", "message", F.lit(batch_id).cast("long").alias("batch_id"),
                   stamp.alias("marked_at")).write.mode("append").parquet(ledger))
    report = f"{batches}/_skipped/batch_id={batch_id}"
    new_names.join(merged, ["file_name", "message"], "left_anti").write.mode("errorifexists").parquet(report)
    entries.unpersist()
    return CompactionRun(batch_id, batch, spark.read.parquet(report))
