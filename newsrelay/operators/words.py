"""Word occurrences over article titles and contents.

Words are exploded from native token arrays and counted with hash
aggregates; partial aggregation before the shuffle collapses frequent words
(a handful of syllables make up a large share of all text) to one row per
task. ``heavy_hitters`` answers "most frequent words" in bounded memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsrelay.functions.text import title_and_content, tokens
from newsrelay.functions.time import WINDOW_SECONDS, window_end, window_start


def message_words(messages: DataFrame, *keep: str) -> DataFrame:
    """One row per word occurrence: the tokens of the title, then of the content."""
    words = tokens(title_and_content(F.col("title"), F.col("content")))
    return messages.select(*keep, F.explode(words).alias("word"))


def total_counts(words: DataFrame) -> DataFrame:
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def window_word_counts(words: DataFrame, time_col: str = "received_at") -> DataFrame:
    counted = (words.groupBy(window_start(F.col(time_col)).alias("window_start"), "word")
               .agg(F.count(F.lit(1)).alias("count")))
    return counted.select("window_start",
                          window_end(F.col("window_start"), WINDOW_SECONDS).alias("window_end"),
                          "word", "count")


def top_k(counts: DataFrame, k: int, item: str = "word", measure: str = "count") -> DataFrame:
    """The k items with the highest measure, ties by item ascending; rank from 1.

    ``orderBy().limit()`` plans as a per-task top-k followed by a merge of k
    rows per task; the rank is numbered over those k rows only.
    """
    top = counts.orderBy(F.col(measure).desc(), F.col(item).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col(measure).desc(), F.col(item).asc()))
    return top.select(rank.cast("int").alias("rank"), item, measure)


def heavy_hitters(words: DataFrame, k: int, tracked: int = 2000) -> DataFrame:
    """The k most frequent words with estimated counts, from a sketch of at most ``tracked`` words."""
    top = words.agg(F.expr(f"approx_top_k(word, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("word"), F.col("count").alias("est_count"))


def neighbour_counts(texts: DataFrame) -> DataFrame:
    """first, second, count: how often two tokens follow each other in the arrays ``tokens``."""
    last = F.greatest(F.size("tokens") - 1, F.lit(0))
    pairs = F.zip_with(F.slice("tokens", 1, last), F.slice("tokens", 2, last),
                       lambda a, b: F.struct(a.alias("first"), b.alias("second")))
    return texts.select(F.inline(pairs)).groupBy("first", "second").agg(F.count(F.lit(1)).alias("count"))


def compounds(pairs: DataFrame, least: int = 5) -> DataFrame:
    """Pairs that occur ``least`` times or more, with how many times more often than by chance (``strength``).

    By chance, a pair occurs as often as its first token starts a pair times
    the share of pairs that its second token ends. Rarer pairs count in both.
    """
    total = float(pairs.agg(F.sum("count")).first()[0] or 0)
    firsts = pairs.groupBy("first").agg(F.sum("count").cast("double").alias("starts"))
    seconds = pairs.groupBy("second").agg(F.sum("count").cast("double").alias("ends"))
    return (pairs.where(F.col("count") >= least).join(firsts, "first").join(seconds, "second")
            .select("first", "second", "count",
                    (F.col("count") * F.lit(total) / (F.col("starts") * F.col("ends"))).alias("strength")))


def rising(words: DataFrame, days: DataFrame, k: int) -> DataFrame:
    """Per day, the k words that spread most: (articles + 1) / (articles the day before + 1).

    ``words`` has a row (day, id, word) for each word of an article, repeats
    allowed; ``days`` are the days with any message. Days after a day without
    one are left out. Ties go to the word in more articles, then by code point.
    """
    spread = words.distinct().groupBy("day", "word").agg(F.count(F.lit(1)).alias("articles"))
    # A day's count also stands beside the next day's, which saves joining the days.
    beside = spread.select("day", "word", "articles", F.lit(0).alias("before")).union(
        spread.select(F.date_add("day", 1), "word", F.lit(0), "articles"))
    both = beside.groupBy("day", "word").agg(F.sum("articles").alias("articles"), F.sum("before").alias("articles_before"))
    compared = both.where("articles > 0").join(days.select(F.date_add("day", 1).alias("day")).distinct(), "day")
    growth = (F.col("articles") + 1) / (F.col("articles_before") + 1)
    most = Window.partitionBy("day").orderBy(growth.desc(), F.col("articles").desc(), F.col("word").asc())
    return compared.withColumn("rank", F.row_number().over(most)).where(F.col("rank") <= k).select(
        "day", "rank", "word", "articles", "articles_before")
