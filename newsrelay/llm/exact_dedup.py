"""Exact de-duplication of new documents against an immutable snapshot of earlier ones.

A snapshot holds one row for each distinct text, in buckets by digest, and
one binary fuse filter for each bucket. A new batch is first grouped within
itself. Its digests then pass the filters, and only those that may be known
are joined with the snapshot, where the bytes decide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from newsrelay.llm import fuse_filter
from newsrelay.session import fresh_dir

#: Expected distinct texts of a bucket; a bucket's filter takes about nine bits for each.
BUCKET_TEXTS = 200_000


@dataclass(frozen=True)
class Snapshot:
    """Folder of a written snapshot and its number of buckets."""

    folder: str
    buckets: int

    def texts(self, spark: SparkSession) -> DataFrame:
        """(key, digest, keep_id, copies, text), one row for each distinct text."""
        return spark.read.parquet(f"{self.folder}/texts")

    def filters(self, spark: SparkSession) -> DataFrame:
        """(bucket, filter)"""
        return spark.read.parquet(f"{self.folder}/filters")


def with_digests(documents: DataFrame) -> DataFrame:
    """(doc_id, text, digest, key): null text counts as empty; the key is 64 bits of the digest."""
    text = F.coalesce("text", F.lit(""))
    return (documents.select("doc_id", text.alias("text"))
            .withColumn("digest", F.unhex(F.sha2("text", 256))).withColumn("key", F.xxhash64("digest")))


def grouped(rows: DataFrame) -> DataFrame:
    """(key, digest, keep_id, copies): counts are added up before the shuffle, however many copies a text has."""
    return rows.groupBy("key", "digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("copies"))


def _kept_texts(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The groups with the text of the row that stands for each."""
    one = rows.select(F.col("doc_id").alias("keep_id"), "digest", "text")
    return groups.join(one, (groups.digest == one.digest) & groups.keep_id.eqNullSafe(one.keep_id)).select(
        groups["*"], "text").dropDuplicates(["digest"])


def write_snapshot(documents: DataFrame) -> Snapshot:
    """Write a snapshot of the documents to a new folder of the shared storage."""
    spark = documents.sparkSession
    folder = fresh_dir(spark, "snapshot")
    rows = with_digests(documents)
    _kept_texts(rows, grouped(rows)).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    buckets = max(1, -(-texts.count() // BUCKET_TEXTS))

    def build(group: pa.Table) -> pa.Table:
        made = fuse_filter.build(group.column("key").to_numpy())
        return pa.table({"bucket": group.column("bucket").slice(0, 1), "filter": pa.array([made], pa.binary())})

    (texts.select(F.pmod("key", F.lit(buckets)).cast("int").alias("bucket"), "key").groupBy("bucket")
     .applyInArrow(build, "bucket int, filter binary").write.parquet(f"{folder}/filters"))
    return Snapshot(folder, buckets)


def may_be_known(groups: DataFrame, snapshot: Snapshot) -> DataFrame:
    """The rows whose key passes the filter of its bucket; no known key is lost.

    Rows of a bucket are dealt into parts of bounded size, each with its own
    copy of the filter, so a batch may be much larger than the snapshot.
    """
    parts = max(1, -(-groups.count() // (snapshot.buckets * BUCKET_TEXTS)))
    part = F.pmod(F.hash("digest"), F.lit(parts))
    keyed = groups.withColumn("bucket", F.pmod("key", F.lit(snapshot.buckets)).cast("int")).withColumn("part", part)
    filters = snapshot.filters(groups.sparkSession).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def screen(rows: pa.Table, made: pa.Table) -> pa.Table:
        rows = rows.drop_columns(["bucket", "part"])
        if not rows.num_rows or not made.num_rows:
            return rows.slice(0, 0)
        hit = fuse_filter.contains(made.column("filter")[0].as_py(), rows.column("key").to_numpy())
        return rows.filter(pa.array(np.asarray(hit)))

    return (keyed.groupBy("bucket", "part").cogroup(filters.groupBy("bucket", "part"))
            .applyInArrow(screen, groups.schema))


def match(batch: DataFrame, snapshot: Snapshot) -> DataFrame:
    """(digest, known_id, known_copies) of the batch's texts that the snapshot has, byte for byte."""
    rows = with_digests(batch)
    positives = _kept_texts(rows, may_be_known(grouped(rows), snapshot))
    known = snapshot.texts(batch.sparkSession).select(
        "key", "digest", F.col("keep_id").alias("known_id"), F.col("copies").alias("known_copies"),
        F.col("text").alias("known_text"))
    return (positives.join(known, ["key", "digest"]).where(F.col("text") == F.col("known_text"))
            .select("digest", "known_id", "known_copies"))


def deduplicate(documents: DataFrame, earlier: DataFrame, later: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for the documents of both parts.

    Texts are equal when their characters are; null counts as empty. The row
    with the largest doc_id stays. Of several rows with that doc_id and text
    all count as kept. Rows without doc_id never stay beside one that has
    it. Other columns are not read.
    """
    known = match(later, write_snapshot(earlier))
    new = grouped(with_digests(later)).drop("key")
    old = grouped(with_digests(earlier)).drop("key").join(known.select("digest"), "digest", "left_anti")
    groups = (new.join(known, "digest", "left")
              .select("digest", F.greatest("keep_id", "known_id").alias("keep_id"),
                      (F.col("copies") + F.coalesce("known_copies", F.lit(0))).alias("group_size"))
              .union(old.select("digest", "keep_id", "copies")))
    return (with_digests(documents).select("doc_id", "digest").join(groups, "digest")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
