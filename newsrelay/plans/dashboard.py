"""Dashboard jobs: what the live page shows, computed over the served tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from newsrelay.operators import counts as C
from newsrelay.operators import dashboard as B
from newsrelay.operators import messages as M
from newsrelay.operators import words as W
from newsrelay.plans.duckdb_base import DECODED_MESSAGES_SQL, duckdb_window_start
from newsrelay.plans.store import read_article_store
from newsrelay.plans.words import DASHBOARD_NOW
from newsrelay.session import staged, use_utc
from newsrelay.sources.tables import read_feed


def source_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Served source counts: per source, its newest 50-second window and the count there."""
    use_utc(spark)
    valid = M.valid_messages(read_feed(spark, folder), "source")
    return C.newest_window(C.window_counts(valid, "source"), "source")


def articles_per_topic(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first n stored articles of each LDA topic by id, NULL topic included."""
    return B.first_per_group(read_article_store(spark, folder), "topic", "id", n,
                             "author", "title")


def topic_summary(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Per topic: articles, how many the list shows, and whether 'more' appears."""
    return B.group_summary(read_article_store(spark, folder), "topic", n)


def recent_source_counts(spark: SparkSession, folder: str,
                         now: dt.datetime = DASHBOARD_NOW) -> DataFrame:
    """Served source counts whose window started within the day before ``now``."""
    return B.recent(source_snapshot(spark, folder), now)


def chart_series(spark: SparkSession, folder: str, now: dt.datetime = DASHBOARD_NOW) -> DataFrame:
    """Recent source counts as two aligned arrays for the chart."""
    return B.chart_series(recent_source_counts(spark, folder, now), "source", "count")


def dashboard_refresh(spark: SparkSession, folder: str, now: dt.datetime = DASHBOARD_NOW,
                      n: int = 5) -> DataFrame:
    """The dashboard in rows: first articles per topic, recent source counts, recent trending words
    and the top five words, computed from the feed and the stored article table.

    The word occurrences are written once and feed both word tables.
    """
    use_utc(spark)
    feed_rows = read_feed(spark, folder)
    words = staged(W.message_words(M.valid_messages(feed_rows, "title", "content"),
                                   "received_at"), "dashboard-words")
    trending = C.newest_window(W.window_word_counts(words), "word")
    return B.payload(read_article_store(spark, folder), source_snapshot(spark, folder), trending,
                     W.total_counts(words), now, n)


_W = duckdb_window_start("received_at")
_SNAPSHOT = DECODED_MESSAGES_SQL + f"""
, c AS (SELECT {_W} AS window_start, source, count(*) AS count FROM valid GROUP BY ALL)
, snap AS (SELECT source, max(window_start) AS window_start,
                  arg_max(count, window_start) AS count FROM c GROUP BY source)
, kept AS (SELECT * FROM snap WHERE window_start
           BETWEEN TIMESTAMP '2024-03-03 00:00:00' AND TIMESTAMP '2024-03-04 00:00:00')
"""

ARTICLES_PER_TOPIC_SQL = """
SELECT topic, rank::INTEGER AS rank, id, author, title FROM (
  SELECT *, row_number() OVER (PARTITION BY topic ORDER BY id) AS rank FROM article_store)
WHERE rank <= 5"""

TOPIC_SUMMARY_SQL = """
SELECT topic, count(*) AS total, least(count(*), 5) AS shown, count(*) >= 5 AS is_full,
       count(*) > 5 AS has_more
FROM article_store GROUP BY topic"""

RECENT_SOURCE_COUNTS_SQL = _SNAPSHOT + "SELECT source, window_start, count FROM kept"

CHART_SERIES_SQL = _SNAPSHOT + """
SELECT coalesce(list(source ORDER BY source NULLS FIRST), []) AS labels,
       coalesce(list(count ORDER BY source NULLS FIRST), []) AS "values" FROM kept"""
