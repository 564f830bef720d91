"""Activity counts over valid messages: windows, hours, days, peaks, authors.

Every count is a hash aggregate with map-side partial aggregation, so a
source holding a large share of the feed adds one partial row per task, not
a hot shuffle partition. Top-n per group uses ``row_number`` over the already
aggregated rows, which Spark limits per group before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsrelay.functions.text import canonical_name
from newsrelay.functions.time import WINDOW, WINDOW_SECONDS, window_end, window_start


def window_counts(df: DataFrame, key: str = "source", time_col: str = "received_at",
                  size: str = WINDOW, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Rows per key and epoch-aligned tumbling window: window_start, window_end, key, count."""
    counted = (df.groupBy(window_start(F.col(time_col), size).alias("window_start"), key)
               .agg(F.count(F.lit(1)).alias("count")))
    return counted.select("window_start", window_end(F.col("window_start"), seconds)
                          .alias("window_end"), key, "count")


def newest_window(counts: DataFrame, key: str) -> DataFrame:
    """Per key, its newest window and the count there (the served snapshot)."""
    out = counts.groupBy(key).agg(
        F.max_by(F.struct("window_start", "count"), F.col("window_start")).alias("_w"))
    return out.select(key, F.col("_w.window_start").alias("window_start"),
                      F.col("_w.count").alias("count"))


def busiest_window(counts: DataFrame, key: str) -> DataFrame:
    """Per key, the window with the highest count; ties go to the earliest window."""
    rank = F.struct(F.col("count"), -F.unix_micros(F.col("window_start")))
    out = counts.groupBy(key).agg(F.max_by(F.struct("window_start", "count"), rank).alias("_w"))
    return out.select(key, F.col("_w.window_start").alias("window_start"),
                      F.col("_w.count").alias("count"))


def distinct_ids_per_window(df: DataFrame, key: str = "source",
                            time_col: str = "received_at") -> DataFrame:
    """Distinct article ids per key and window; pre-aggregated on (window, key, id)."""
    per_id = df.groupBy(window_start(F.col(time_col)).alias("window_start"), key, "id").count()
    return per_id.groupBy("window_start", key).agg(F.count(F.lit(1)).alias("articles"))


def hourly_counts(df: DataFrame, key: str = "source") -> DataFrame:
    """Rows per key and UTC hour of arrival (needs a UTC session)."""
    return (df.groupBy(F.date_trunc("hour", F.col("received_at")).alias("hour"), key)
            .agg(F.count(F.lit(1)).alias("messages")))


def daily_counts(df: DataFrame, key: str, alias: str | None = None) -> DataFrame:
    """Rows per key and UTC day of arrival (needs a UTC session)."""
    return (df.groupBy(F.to_date(F.col("received_at")).alias("day"),
                       F.col(key).alias(alias or key))
            .agg(F.count(F.lit(1)).alias("messages")))


def top_n_per_group(counts: DataFrame, group: str, item: str, measure: str, n: int) -> DataFrame:
    """The n items with the highest measure per group, ties by item ascending; rank from 1."""
    order = Window.partitionBy(group).orderBy(F.col(measure).desc(), F.col(item).asc())
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= n).select(group, F.col("rank").cast("int"), item, measure)


def top_authors(df: DataFrame, n: int = 3) -> DataFrame:
    """The n authors with most messages per source (authors missing or null ignored)."""
    counts = (df.where(F.col("author").isNotNull()).groupBy("source", "author")
              .agg(F.count(F.lit(1)).alias("messages")))
    return top_n_per_group(counts, "source", "author", "messages", n)


def name_variants(df: DataFrame, key: str = "source") -> DataFrame:
    """Canonical names (trimmed, lower-cased) spelt in two or more raw ways.

    Counts are first reduced to one row per raw spelling, so the per-name
    list holds spellings, never messages.
    """
    spellings = (df.where(F.col(key).isNotNull())
                 .groupBy(canonical_name(F.col(key)).alias("canonical"), key)
                 .agg(F.count(F.lit(1)).alias("n")))
    out = spellings.groupBy("canonical").agg(
        F.array_sort(F.collect_list(key)).alias("variants"),
        F.sum("n").alias("messages"))
    return out.where(F.size("variants") >= 2)


def resends(df: DataFrame) -> DataFrame:
    """Ids with two or more valid messages, their arrival span and distinct titles (NULL is one)."""
    out = df.groupBy("id").agg(
        F.count(F.lit(1)).alias("sends"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        (F.count_distinct("title")
         + F.max(F.when(F.col("title").isNull(), 1).otherwise(0))).cast("long").alias("titles"))
    return out.where(F.col("sends") >= 2)
