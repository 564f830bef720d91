"""Jobs over the landing-zone listing and the processed ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsrelay.operators import landing as L
from newsrelay.operators import messages as M
from newsrelay.operators.archive import archived_records, latest_versions, shared_arrivals
from newsrelay.plans.duckdb_base import DECODED_MESSAGES_SQL
from newsrelay.session import fresh_dir, staged, use_utc
from newsrelay.sources.tables import read_feed, read_table


def unprocessed_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landing entries, of any kind, that no compaction run has marked as processed."""
    listing = read_table(spark, folder, "landing_files").select("file_name", "landed_at")
    return L.unprocessed(listing, read_table(spark, folder, "processed_ledger"))


def ledger_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger names whose landing file no longer exists."""
    return L.orphans(read_table(spark, folder, "processed_ledger"),
                     read_table(spark, folder, "landing_files"))


def archive_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Parsable feed messages (one JSON object) that the archiver never landed."""
    use_utc(spark)
    parsable = M.object_messages(read_feed(spark, folder))
    return L.unarchived(parsable, read_table(spark, folder, "landing_files"))


def duplicate_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Messages landed more than once, with their first and last file."""
    return L.archived_twice(read_table(spark, folder, "landing_files"))


def restore_articles_from_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the latest version of every article from the archived files alone, and write it as a table.

    Files and records that cannot be read are listed in a folder beside it.
    """
    use_utc(spark)
    records = staged(archived_records(read_table(spark, folder, "archive_files")), "archived-records")
    records.where("problem is not null").select("file_name", "record_no", "problem").write.parquet(
        fresh_dir(spark, "archive-rejects"))
    return staged(latest_versions(records), "restored-articles")


def entries_with_shared_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Archived files that hold several messages, because these arrived in the same microsecond."""
    use_utc(spark)
    return shared_arrivals(archived_records(read_table(spark, folder, "archive_files")))


UNPROCESSED_LANDING_FILES_SQL = """
SELECT file_name, timezone('UTC', landed_at) AS landed_at FROM landing_files
WHERE file_name NOT IN (SELECT file_name FROM processed_ledger)"""

LEDGER_ORPHANS_SQL = """
SELECT file_name, count(*) AS times_marked, min(batch_id) AS first_batch_id,
       timezone('UTC', max(marked_at)) AS last_marked_at
FROM processed_ledger WHERE file_name NOT IN (SELECT file_name FROM landing_files)
GROUP BY file_name"""

ARCHIVE_GAPS_SQL = DECODED_MESSAGES_SQL + """
SELECT topic_partition, msg_offset, received_at FROM decoded d
WHERE is_object AND NOT EXISTS (
  SELECT 1 FROM landing_files l
  WHERE l.topic_partition = d.topic_partition AND l.msg_offset = d.msg_offset)"""

DUPLICATE_ARCHIVE_FILES_SQL = """
SELECT topic_partition, msg_offset, count(*) AS files,
       arg_min(file_name, (landed_at, file_name)) AS first_file,
       arg_min(file_name, (-epoch_us(landed_at), file_name)) AS last_file
FROM landing_files WHERE topic_partition IS NOT NULL AND msg_offset IS NOT NULL
GROUP BY ALL HAVING count(*) > 1"""
