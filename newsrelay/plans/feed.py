"""Jobs over the message feed: parsing, rejects, activity counts and feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsrelay.functions.time import archive_name, seconds_between
from newsrelay.operators import counts as C
from newsrelay.operators import messages as M
from newsrelay.plans.duckdb_base import DECODED_MESSAGES_SQL, duckdb_window_start
from newsrelay.session import staged, use_utc
from newsrelay.sources.tables import read_feed

PARSED_COLUMNS = ["topic_partition", "msg_offset", "received_at", "id", "author", "content",
                  "picture_count", "processed", "source", "title", "topic", "url", "crawled_at"]


def parse_feed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed article rows, one per distinct valid message (rejects: quarantine_bad_messages)."""
    use_utc(spark)
    return M.parsed_articles(read_feed(spark, folder)).select(*PARSED_COLUMNS)


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that cannot become article rows, with the first reason and the raw text."""
    use_utc(spark)
    return M.rejected_messages(read_feed(spark, folder))


def source_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages per source and 50-second arrival window (the dashboard's main count)."""
    use_utc(spark)
    valid = M.valid_messages(read_feed(spark, folder), "source")
    return C.window_counts(valid, "source", "received_at")


def source_window_counts_by_crawl_time(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages per source and 50-second window of crawl time (unreadable times left out)."""
    use_utc(spark)
    valid = M.valid_messages(read_feed(spark, folder), "source", "crawled_at")
    return C.window_counts(valid.where(F.col("crawled_at").isNotNull()), "source", "crawled_at")


def busiest_window_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """Each source's busiest 50-second arrival window, ties to the earliest."""
    use_utc(spark)
    valid = M.valid_messages(read_feed(spark, folder), "source")
    return C.busiest_window(C.window_counts(valid, "source"), "source")


def distinct_articles_per_source_window(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct article ids per source and 50-second arrival window."""
    use_utc(spark)
    valid = M.valid_messages(read_feed(spark, folder), "source")
    return C.distinct_ids_per_window(valid, "source").select("window_start", "source", "articles")


def source_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages per source and UTC hour of arrival."""
    use_utc(spark)
    return C.hourly_counts(M.valid_messages(read_feed(spark, folder), "source"), "source")


def category_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages per editorial category and UTC day of arrival."""
    use_utc(spark)
    return C.daily_counts(M.valid_messages(read_feed(spark, folder), "topic"), "topic", "category")


def top_authors_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """The three authors with most valid messages in each source."""
    use_utc(spark)
    return C.top_authors(M.valid_messages(read_feed(spark, folder), "source", "author"), 3)


def source_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Source names that differ only in case or surrounding whitespace."""
    use_utc(spark)
    return C.name_variants(M.valid_messages(read_feed(spark, folder), "source"), "source")


def resent_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Articles with two or more valid messages: sends, arrival span, distinct titles."""
    use_utc(spark)
    return C.resends(M.valid_messages(read_feed(spark, folder), "title"))


def latest_article_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """The latest valid message of every article id, with its number of sends."""
    use_utc(spark)
    fields = [c for c in PARSED_COLUMNS if c != "id"]
    # Written once. Repeated messages matter for the count only, so texts are not shuffled to find them.
    parsed = staged(M.valid_rows(read_feed(spark, folder), *fields), "parsed-articles")
    sends = M.distinct_messages(parsed.select(*M.PAIR, "id")).groupBy("id").agg(F.count(F.lit(1)).alias("sends"))
    return M.latest_per_id(parsed, fields).join(sends, "id").select(*PARSED_COLUMNS, "sends")


def archive_name_for_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The landing file name the archiver derives from each message's arrival time."""
    use_utc(spark)
    feed = read_feed(spark, folder).select(*M.PAIR, "received_at")
    return M.distinct_messages(feed).withColumn("file_name", archive_name(F.col("received_at")))


def partition_offset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Offset coverage per topic partition: range, distinct offsets, gaps, repeated rows.

    Pre-aggregated on (partition, offset) first: a topic has few partitions,
    so grouping raw rows by partition alone would send a third of the feed to
    one task; the second aggregate sees one small row per offset and combines
    them map-side.
    """
    use_utc(spark)
    per_offset = (read_feed(spark, folder).groupBy(*M.PAIR)
                  .agg(F.count(F.lit(1)).alias("copies")))
    out = per_offset.groupBy("topic_partition").agg(
        F.min("msg_offset").alias("min_offset"), F.max("msg_offset").alias("max_offset"),
        F.count(F.lit(1)).alias("messages"), F.sum("copies").alias("rows"))
    return out.select(
        "topic_partition", "min_offset", "max_offset", "messages",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing"),
        (F.col("rows") - F.col("messages")).alias("repeated_rows"))


# Offsets per block when measuring lateness: bounds the rows one ordered window holds.
LATENESS_BLOCK = 100_000


def late_messages_per_partition(spark: SparkSession, folder: str, late_after_s: float = 50.0,
                                block: int = LATENESS_BLOCK) -> DataFrame:
    """Per partition: messages, how many arrived over ``late_after_s`` behind the stream, largest lag.

    A message's lag is the greatest arrival time among lower offsets of its
    partition minus its own. That running maximum is computed in blocks of
    ``block`` offsets: a small table of per-block maxima gives the maximum of
    all earlier blocks, and an ordered window inside each block finishes it.
    No task ever holds more than one block, however large a partition grows.
    """
    use_utc(spark)
    msgs = M.distinct_messages(read_feed(spark, folder).select(*M.PAIR, "received_at"))
    msgs = msgs.withColumn("block", F.floor(F.col("msg_offset") / F.lit(block)))
    block_max = msgs.groupBy("topic_partition", "block").agg(F.max("received_at").alias("bmax"))
    earlier = Window.partitionBy("topic_partition").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    before_block = block_max.select("topic_partition", "block",
                                    F.max("bmax").over(earlier).alias("before_block"))
    inside = Window.partitionBy("topic_partition", "block").orderBy("msg_offset").rowsBetween(
        Window.unboundedPreceding, -1)
    with_prev = (msgs.join(before_block, ["topic_partition", "block"], "left")
                 .withColumn("prev_max", F.greatest(F.col("before_block"),
                                                    F.max("received_at").over(inside))))
    lag = F.greatest(F.coalesce(seconds_between(F.col("prev_max"), F.col("received_at")),
                                F.lit(0.0)), F.lit(0.0))
    return (with_prev.withColumn("lag", lag).groupBy("topic_partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("lag") > late_after_s, 1)).alias("late"),
        F.max("lag").cast("double").alias("max_lag_seconds")))


def publish_delay_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of crawl-to-first-publication delay per source.

    ``percentile_approx`` keeps a bounded quantile summary per source; with
    ``accuracy`` 10,000 the rank error is at most n / 10,000.
    """
    use_utc(spark)
    valid = M.valid_messages(read_feed(spark, folder), "source", "crawled_at")
    first = M.first_per_id(valid, ["received_at", "source", "crawled_at"])
    delays = first.where(F.col("crawled_at").isNotNull()).withColumn(
        "delay", seconds_between(F.col("received_at"), F.col("crawled_at")))
    out = delays.groupBy("source").agg(
        F.count(F.lit(1)).alias("ids"),
        F.percentile_approx("delay", [0.5, 0.9], accuracy).alias("_q"))
    return out.select("source", "ids", F.col("_q")[0].alias("p50_delay_s"),
                      F.col("_q")[1].alias("p90_delay_s"))


def approx_distinct_articles_per_source_day(spark: SparkSession, folder: str,
                                            rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct article ids per source and UTC day of arrival."""
    use_utc(spark)
    valid = M.valid_messages(read_feed(spark, folder), "source")
    return valid.groupBy(F.to_date("received_at").alias("day"), "source").agg(
        F.approx_count_distinct("id", rsd).alias("articles"))


def source_daily_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each source's valid messages per UTC day and its share of that day's total.

    Spots a source that suddenly dominates or vanishes. The share is taken
    over the already aggregated (day, source) rows, one small group per day.
    """
    use_utc(spark)
    daily = C.daily_counts(M.valid_messages(read_feed(spark, folder), "source"), "source")
    day_total = F.sum("messages").over(Window.partitionBy("day"))
    return daily.select("day", "source", "messages",
                        (F.col("messages") / day_total).alias("share"))


# Longest plausible gap between crawling an article and publishing it.
MAX_PUBLISH_DELAY_S = 86_400


def crawl_arrival_outliers(spark: SparkSession, folder: str,
                           max_delay_s: int = MAX_PUBLISH_DELAY_S) -> DataFrame:
    """Valid messages that arrived before their crawl time or more than a day after it.

    Either points at a wrong clock or a replayed backlog; messages without a
    readable crawl time are not judged.
    """
    use_utc(spark)
    valid = M.valid_messages(read_feed(spark, folder), "source", "crawled_at")
    delay = seconds_between(F.col("received_at"), F.col("crawled_at"))
    kind = (F.when(delay < 0, "arrived_before_crawl")
            .when(delay > max_delay_s, "arrived_after_a_day"))
    return (valid.where(F.col("crawled_at").isNotNull())
            .select(*M.PAIR, "id", "source", "crawled_at", "received_at",
                    delay.alias("delay_s"), kind.alias("kind"))
            .where(F.col("kind").isNotNull()))


def title_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Articles sent with more than one title: one row per title, in the order it first appeared.

    version numbers an article's titles by their first message (least in
    offset, arrival, partition); NULL is a title of its own. Rows are per
    (id, title), so an article resent many times costs one row per title.
    """
    use_utc(spark)
    valid = M.valid_messages(read_feed(spark, folder), "title")
    per_title = valid.groupBy("id", "title").agg(
        F.min(F.struct("msg_offset", "received_at", "topic_partition")).alias("_first"),
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"),
        F.count(F.lit(1)).alias("messages"))
    titles = F.count(F.lit(1)).over(Window.partitionBy("id"))
    order = F.row_number().over(Window.partitionBy("id").orderBy("_first"))
    ranked = per_title.select("*", titles.alias("_titles"), order.cast("int").alias("version"))
    return ranked.where(F.col("_titles") >= 2).select(
        "id", "version", "title", "first_received", "last_received", "messages")


# DuckDB statements stating what the jobs above return.
_W = duckdb_window_start("received_at")

PARSE_FEED_MESSAGES_SQL = DECODED_MESSAGES_SQL + "SELECT * FROM valid"

QUARANTINE_BAD_MESSAGES_SQL = DECODED_MESSAGES_SQL + """
SELECT topic_partition, msg_offset, received_at, reason, raw AS raw_value
FROM decoded WHERE reason IS NOT NULL"""

SOURCE_WINDOW_COUNTS_SQL = DECODED_MESSAGES_SQL + f"""
SELECT {_W} AS window_start, {_W} + INTERVAL 50 SECOND AS window_end, source,
       count(*) AS count
FROM valid GROUP BY ALL"""

SOURCE_WINDOW_COUNTS_BY_CRAWL_TIME_SQL = DECODED_MESSAGES_SQL + f"""
SELECT {duckdb_window_start('crawled_at')} AS window_start,
       {duckdb_window_start('crawled_at')} + INTERVAL 50 SECOND AS window_end, source,
       count(*) AS count
FROM valid WHERE crawled_at IS NOT NULL GROUP BY ALL"""

BUSIEST_WINDOW_PER_SOURCE_SQL = DECODED_MESSAGES_SQL + f"""
, c AS (SELECT source, {_W} AS window_start, count(*) AS count FROM valid GROUP BY ALL)
SELECT source, window_start, count FROM (
  SELECT *, row_number() OVER (PARTITION BY source ORDER BY count DESC, window_start) AS rn
  FROM c) WHERE rn = 1"""

DISTINCT_ARTICLES_PER_SOURCE_WINDOW_SQL = DECODED_MESSAGES_SQL + f"""
SELECT {_W} AS window_start, source, count(DISTINCT id) AS articles FROM valid GROUP BY ALL"""

SOURCE_HOURLY_COUNTS_SQL = DECODED_MESSAGES_SQL + """
SELECT date_trunc('hour', received_at) AS hour, source, count(*) AS messages
FROM valid GROUP BY ALL"""

CATEGORY_DAILY_COUNTS_SQL = DECODED_MESSAGES_SQL + """
SELECT CAST(received_at AS DATE) AS day, topic AS category, count(*) AS messages
FROM valid GROUP BY ALL"""

TOP_AUTHORS_PER_SOURCE_SQL = DECODED_MESSAGES_SQL + """
, c AS (SELECT source, author, count(*) AS messages FROM valid
        WHERE author IS NOT NULL GROUP BY ALL)
SELECT source, rank::INTEGER AS rank, author, messages FROM (
  SELECT *, row_number() OVER (PARTITION BY source ORDER BY messages DESC, author) AS rank
  FROM c) WHERE rank <= 3"""

SOURCE_NAME_VARIANTS_SQL = DECODED_MESSAGES_SQL + """
, c AS (SELECT lower(regexp_replace(source, '^\\s+|\\s+$', '', 'g')) AS canonical, source,
               count(*) AS n FROM valid WHERE source IS NOT NULL GROUP BY ALL)
SELECT canonical, list_sort(list(source)) AS variants, sum(n)::BIGINT AS messages
FROM c GROUP BY canonical HAVING count(*) >= 2"""

RESENT_ARTICLES_SQL = DECODED_MESSAGES_SQL + """
SELECT id, count(*) AS sends, min(received_at) AS first_received,
       max(received_at) AS last_received,
       (count(DISTINCT title) + max(CASE WHEN title IS NULL THEN 1 ELSE 0 END))::BIGINT AS titles
FROM valid GROUP BY id HAVING count(*) >= 2"""

LATEST_ARTICLE_PER_ID_SQL = DECODED_MESSAGES_SQL + """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, count(*) OVER (PARTITION BY id) AS sends,
         row_number() OVER (PARTITION BY id ORDER BY msg_offset DESC, received_at DESC,
                                                   topic_partition DESC) AS rn
  FROM valid) WHERE rn = 1"""

ARCHIVE_NAME_FOR_MESSAGES_SQL = DECODED_MESSAGES_SQL + """
SELECT topic_partition, msg_offset, received_at,
       concat(year(received_at), '_', month(received_at), '_', day(received_at), '_',
              hour(received_at), '_', minute(received_at), '_', second(received_at), '_',
              epoch_us(received_at) % 1000000, '.csv') AS file_name
FROM decoded"""

PARTITION_OFFSET_RANGES_SQL = """
SELECT topic_partition, min(msg_offset) AS min_offset, max(msg_offset) AS max_offset,
       count(DISTINCT msg_offset) AS messages,
       max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS missing,
       count(*) - count(DISTINCT msg_offset) AS repeated_rows
FROM feed_messages GROUP BY topic_partition"""

LATE_MESSAGES_PER_PARTITION_SQL = DECODED_MESSAGES_SQL + """
, lagged AS (
  SELECT topic_partition,
         greatest(coalesce(epoch_us(max(received_at) OVER (PARTITION BY topic_partition
                  ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
                  - epoch_us(received_at), 0), 0) / 1e6 AS lag
  FROM decoded)
SELECT topic_partition, count(*) AS messages, count(*) FILTER (WHERE lag > 50) AS late,
       max(lag)::DOUBLE AS max_lag_seconds
FROM lagged GROUP BY topic_partition"""

SOURCE_DAILY_SHARE_SQL = DECODED_MESSAGES_SQL + """
, d AS (SELECT CAST(received_at AS DATE) AS day, source, count(*) AS messages
        FROM valid GROUP BY ALL)
SELECT day, source, messages, messages / sum(messages) OVER (PARTITION BY day) AS share FROM d"""

CRAWL_ARRIVAL_OUTLIERS_SQL = DECODED_MESSAGES_SQL + """
, t AS (SELECT topic_partition, msg_offset, id, source, crawled_at, received_at,
               (epoch_us(received_at) - epoch_us(crawled_at)) / 1e6 AS delay_s
        FROM valid WHERE crawled_at IS NOT NULL)
SELECT *, CASE WHEN delay_s < 0 THEN 'arrived_before_crawl' ELSE 'arrived_after_a_day' END AS kind
FROM t WHERE delay_s < 0 OR delay_s > 86400"""

TITLE_VERSIONS_SQL = DECODED_MESSAGES_SQL + """
, t AS (SELECT id, title, min((msg_offset, received_at, topic_partition)) AS first_msg,
               min(received_at) AS first_received, max(received_at) AS last_received,
               count(*) AS messages
        FROM valid GROUP BY id, title)
SELECT id, version::INTEGER AS version, title, first_received, last_received, messages FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY first_msg) AS version,
         count(*) OVER (PARTITION BY id) AS titles FROM t)
WHERE titles >= 2"""
