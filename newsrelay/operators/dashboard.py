"""Dashboard queries: articles per topic, topic summary, recent counts, chart series."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsrelay.functions.time import lookback_bounds
from newsrelay.operators.words import top_k


def first_per_group(df: DataFrame, group: str, order_by: str, n: int, *columns: str) -> DataFrame:
    """The first n rows of each group by ``order_by``; rank from 1; NULL is a group.

    ``row_number() <= n`` lets Spark keep only n rows per group in each task
    before the shuffle (a group limit), so a topic holding a large share of
    the table costs n rows per task, not the whole group in one task.
    """
    ranked = df.withColumn("rank", F.row_number().over(
        Window.partitionBy(group).orderBy(F.col(order_by).asc())))
    return ranked.where(F.col("rank") <= n).select(group, F.col("rank").cast("int"), order_by,
                                                   *columns)


def group_summary(df: DataFrame, group: str, n: int = 5) -> DataFrame:
    """Rows per group, how many a list of n shows, and the two 'more' conditions."""
    totals = df.groupBy(group).agg(F.count(F.lit(1)).alias("total"))
    return totals.select(group, "total", F.least(F.col("total"), F.lit(n)).cast("long").alias("shown"),
                         (F.col("total") >= n).alias("is_full"), (F.col("total") > n).alias("has_more"))


def recent(df: DataFrame, now: dt.datetime, days: int = 1, time_col: str = "window_start") -> DataFrame:
    """Rows whose ``time_col`` lies in [now - days, now], both ends inclusive, whole seconds."""
    start, end = lookback_bounds(now, days)
    return df.where(F.col(time_col).between(start, end))


def chart_series(df: DataFrame, label: str, value: str) -> DataFrame:
    """One row of two aligned arrays: labels in code-point order (NULL first) and their values.

    The input is a served snapshot with one row per label, already bounded by
    the number of labels; it is gathered into one row, which is the chart.
    """
    pairs = F.array_sort(F.collect_list(F.struct(
        F.col(label).isNotNull().alias("_has"), F.col(label).alias("label"),
        F.col(value).alias("value"))))
    out = df.agg(pairs.alias("_p"))
    return out.select(F.transform("_p", lambda p: p["label"]).alias("labels"),
                      F.transform("_p", lambda p: p["value"]).alias("values"))


def payload(articles: DataFrame, source_snapshot: DataFrame, trending_snapshot: DataFrame,
            total_words: DataFrame, now: dt.datetime, n: int = 5, k: int = 5) -> DataFrame:
    """The dashboard's content from the served tables, one row for each entry of its four sections.

    articles: the first n stored articles per topic; source_counts and
    trending_words: served counts of the last day; top_words: the k most
    frequent words. Columns that a section has no use for are NULL.
    """
    sections = {
        "articles": first_per_group(articles, "topic", "id", n, "author", "title"),
        "source_counts": recent(source_snapshot, now).select("source", "window_start", "count"),
        "trending_words": recent(trending_snapshot, now).select("word", "window_start", "count"),
        "top_words": top_k(total_words, k),
    }
    rows = [part.select(F.lit(name).alias("section"), "*") for name, part in sections.items()]
    whole = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
    return whole.select("section", "rank", "topic", "id", "author", "title", "source", "word", "window_start", "count")
