"""The landing zone and its processed ledger: what is new, missing, orphaned or doubled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrelay.operators.messages import PAIR


def unprocessed(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Landing entries whose name no compaction run has marked (exact comparison)."""
    return listing.join(ledger.select("file_name"), "file_name", "left_anti")


def orphans(ledger: DataFrame, listing: DataFrame) -> DataFrame:
    """Ledger names with no landing entry, with how often and when they were marked."""
    gone = ledger.join(listing.select("file_name"), "file_name", "left_anti")
    return gone.groupBy("file_name").agg(F.count(F.lit(1)).alias("times_marked"),
                                         F.min("batch_id").alias("first_batch_id"),
                                         F.max("marked_at").alias("last_marked_at"))


def unarchived(messages: DataFrame, listing: DataFrame) -> DataFrame:
    """Messages whose (partition, offset) pair appears on no landing entry."""
    landed = listing.where(F.col("topic_partition").isNotNull() & F.col("msg_offset").isNotNull())
    return messages.join(landed.select(*PAIR), PAIR, "left_anti")


def archived_twice(listing: DataFrame) -> DataFrame:
    """Pairs landed more than once, with their first and last file by landing time."""
    landed = listing.where(F.col("topic_partition").isNotNull() & F.col("msg_offset").isNotNull())
    out = landed.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("files"),
        F.min_by("file_name", F.struct("landed_at", "file_name")).alias("first_file"),
        F.min_by("file_name", F.struct(-F.unix_micros("landed_at"), F.col("file_name")))
        .alias("last_file"))
    return out.where(F.col("files") > 1)
