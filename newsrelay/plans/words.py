"""Jobs that count words in article titles and contents (the word tables and top words)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrelay.functions.text import title_and_content, tokens
from newsrelay.functions.time import lookback_bounds
from newsrelay.operators import counts as C
from newsrelay.operators import documents as D
from newsrelay.operators import messages as M
from newsrelay.operators import words as W
from newsrelay.operators.dashboard import chart_series
from newsrelay.plans.duckdb_base import DECODED_MESSAGES_SQL, duckdb_tokens, duckdb_window_start
from newsrelay.session import staged, use_utc
from newsrelay.sources.tables import read_feed

# The time the dashboard's "last day" ends at.
DASHBOARD_NOW = dt.datetime(2024, 3, 4, 0, 0, 0, tzinfo=dt.timezone.utc)


def _words(spark: SparkSession, folder: str, *keep: str) -> DataFrame:
    msgs = M.valid_messages(read_feed(spark, folder), "title", "content", *keep)
    return W.message_words(msgs, *keep)


def total_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every word over all valid messages (the total word table)."""
    use_utc(spark)
    return W.total_counts(_words(spark, folder))


def trending_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences per word and 50-second arrival window (the trending word table)."""
    use_utc(spark)
    return W.window_word_counts(_words(spark, folder, "received_at"))


def trending_word_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Per word, its newest window and its occurrences there (the served trending table)."""
    use_utc(spark)
    counts = W.window_word_counts(_words(spark, folder, "received_at"))
    return C.newest_window(counts, "word")


def recent_trending_words(spark: SparkSession, folder: str,
                          now: dt.datetime = DASHBOARD_NOW) -> DataFrame:
    """Served trending words whose newest window started within one day before ``now``."""
    snapshot = trending_word_snapshot(spark, folder)
    start, end = lookback_bounds(now)
    return snapshot.where(F.col("window_start").between(start, end))


def top_words(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k most frequent words, ties by code point; rank 1 is the most frequent."""
    use_utc(spark)
    return W.top_k(W.total_counts(_words(spark, folder)), k)


def approx_top_words(spark: SparkSession, folder: str, k: int = 5,
                     tracked: int = 2000) -> DataFrame:
    """The k most frequent words estimated in bounded memory."""
    use_utc(spark)
    # Twice as many as asked for, so that close counts are put in order by the same rule as exact ones.
    estimates = W.heavy_hitters(_words(spark, folder), 2 * k, tracked)
    return W.top_k(estimates, k, measure="est_count")


def approx_distinct_words_per_source(spark: SparkSession, folder: str,
                                     rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of each source's vocabulary size."""
    use_utc(spark)
    tokens_of = tokens(title_and_content(F.col("title"), F.col("content")))
    # The outer form keeps sources whose messages have no word.
    words = M.valid_rows(read_feed(spark, folder), "source", "title", "content").select(
        "source", F.explode_outer(tokens_of).alias("word"))
    return words.groupBy("source").agg(F.approx_count_distinct("word", rsd).alias("distinct_words"))


def rising_words(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k words of each day that spread most over articles, compared with the day before."""
    use_utc(spark)
    messages = M.valid_rows(read_feed(spark, folder), "title", "content").withColumn("day", F.to_date("received_at"))
    found = F.array_distinct(tokens(title_and_content(F.col("title"), F.col("content"))))
    return W.rising(messages.select("day", "id", F.explode(found).alias("word")), messages.select("day"), k)


def compound_words(spark: SparkSession, folder: str, least: int = 5) -> DataFrame:
    """Neighbouring syllables that belong together as one word, from the latest message of each article."""
    use_utc(spark)
    latest = D.latest_articles(read_feed(spark, folder), ["title", "content"])
    # Title and content are texts of their own, so no pair spans the two.
    texts = latest.select(F.explode(F.array(tokens(F.col("title")), tokens(F.col("content")))).alias("tokens"))
    return W.compounds(staged(W.neighbour_counts(texts), "neighbours"), least)


def trending_word_chart_series(spark: SparkSession, folder: str, now: dt.datetime = DASHBOARD_NOW) -> DataFrame:
    """Recent trending words as two aligned arrays for the dashboard's word chart."""
    return chart_series(recent_trending_words(spark, folder, now), "word", "count")


_WORDS_CTE = DECODED_MESSAGES_SQL + f"""
, words AS (
  SELECT received_at, source, unnest({duckdb_tokens("concat_ws(' ', title, content)")}) AS word
  FROM valid)
"""
_W = duckdb_window_start("received_at")

TOTAL_WORD_COUNTS_SQL = _WORDS_CTE + "SELECT word, count(*) AS count FROM words GROUP BY word"

TRENDING_WORD_COUNTS_SQL = _WORDS_CTE + f"""
SELECT {_W} AS window_start, {_W} + INTERVAL 50 SECOND AS window_end, word, count(*) AS count
FROM words GROUP BY ALL"""

_SNAPSHOT = _WORDS_CTE + f"""
, c AS (SELECT {_W} AS window_start, word, count(*) AS count FROM words GROUP BY ALL)
, snap AS (SELECT word, arg_max(window_start, window_start) AS window_start,
                  arg_max(count, window_start) AS count FROM c GROUP BY word)
"""

TRENDING_WORD_SNAPSHOT_SQL = _SNAPSHOT + "SELECT * FROM snap"

RECENT_TRENDING_WORDS_SQL = _SNAPSHOT + """
SELECT * FROM snap
WHERE window_start BETWEEN TIMESTAMP '2024-03-03 00:00:00' AND TIMESTAMP '2024-03-04 00:00:00'"""

TOP_WORDS_SQL = _WORDS_CTE + """
SELECT row_number() OVER (ORDER BY count DESC, word)::INTEGER AS rank, word, count FROM (
  SELECT word, count(*) AS count FROM words GROUP BY word ORDER BY count DESC, word LIMIT 5)"""


RISING_WORDS_SQL = _WORDS_CTE + """
, days AS (SELECT DISTINCT received_at::DATE AS day FROM valid)
, spread AS (
  SELECT received_at::DATE AS day, word, count(DISTINCT id) AS articles FROM (
    SELECT received_at, id, unnest(""" + duckdb_tokens("concat_ws(' ', title, content)") + """) AS word FROM valid)
  GROUP BY ALL)
SELECT day, rank::INTEGER AS rank, word, articles, articles_before FROM (
  SELECT a.day, a.word, a.articles, coalesce(b.articles, 0) AS articles_before,
         row_number() OVER (PARTITION BY a.day ORDER BY (a.articles + 1) / (coalesce(b.articles, 0) + 1) DESC,
                            a.articles DESC, a.word) AS rank
  FROM spread a LEFT JOIN spread b ON a.word = b.word AND a.day = b.day + 1
  WHERE a.day - 1 IN (SELECT day FROM days))
WHERE rank <= 5"""

COMPOUND_WORDS_SQL = DECODED_MESSAGES_SQL + f"""
, latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY msg_offset DESC,
                 received_at DESC, topic_partition DESC) AS rn FROM valid) WHERE rn = 1)
, token_lists AS (SELECT {duckdb_tokens("title")} AS t FROM latest UNION ALL SELECT {duckdb_tokens("content")} FROM latest)
, places AS (SELECT t, unnest(range(1, len(t))) AS k FROM token_lists)
, pairs AS (SELECT t[k] AS first, t[k + 1] AS second, count(*) AS count FROM places GROUP BY ALL)
, sums AS (SELECT *, sum(count) OVER () AS n, sum(count) OVER (PARTITION BY first) AS a,
                  sum(count) OVER (PARTITION BY second) AS b FROM pairs)
SELECT first, second, count, count * n::DOUBLE / (a::DOUBLE * b) AS strength FROM sums WHERE count >= 5"""

TRENDING_WORD_CHART_SERIES_SQL = _SNAPSHOT + """
SELECT coalesce(list(word ORDER BY word), []) AS labels, coalesce(list(count ORDER BY word), []) AS "values"
FROM snap WHERE window_start BETWEEN TIMESTAMP '2024-03-03 00:00:00' AND TIMESTAMP '2024-03-04 00:00:00'"""
