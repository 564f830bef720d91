"""Article documents for the topic model: text, tokens, stop words, vocabulary, term counts."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsrelay.functions.text import article_text, tokens
from newsrelay.operators.messages import latest_per_id, valid_rows


def latest_articles(feed: DataFrame, columns: list[str]) -> DataFrame:
    """One row per valid id with the requested fields of its latest message."""
    return latest_per_id(valid_rows(feed, *columns), columns)


def documents(feed: DataFrame, keep: tuple[str, ...] = (), include_topic: bool = True) -> DataFrame:
    """One document per valid id: ``text`` from its latest title, content and category.

    ``include_topic=False`` leaves the editorial category out of the text.
    """
    latest = latest_articles(feed, list(dict.fromkeys(["title", "content", "topic", *keep])))
    category = F.col("topic") if include_topic else None
    return latest.select("id", *keep, article_text(F.col("title"), F.col("content"),
                                                   category).alias("text"))


def document_tokens(docs: DataFrame) -> DataFrame:
    return docs.withColumn("tokens", tokens(F.col("text")))


def stop_word_set(stop_words: DataFrame) -> DataFrame:
    """Distinct lower-cased stop words, surrounding whitespace trimmed, empties dropped."""
    trimmed = F.regexp_replace(F.col("word"), r"(?U)^\s+|\s+$", "")
    return (stop_words.select(F.lower(trimmed).alias("stop")).where(F.col("stop") != "")
            .distinct())


def remove_stop_words(docs: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop tokens equal to a stop word, ignoring case; order and repeats of the rest stay.

    The words are joined, so the list may have any length.
    """
    stops = stop_word_set(stop_words)
    exploded = docs.select("id", F.posexplode("tokens").alias("pos", "token"))
    kept = exploded.join(stops, F.lower(F.col("token")) == F.col("stop"), "left_anti")
    regrouped = kept.groupBy("id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "token"))),
                    lambda s: s["token"]).alias("kept"))
    return (docs.join(regrouped, "id", "left")
            .withColumn("tokens", F.coalesce(F.col("kept"), F.array().cast("array<string>")))
            .drop("kept"))


def term_stats(docs: DataFrame) -> DataFrame:
    """Per term: tf (total occurrences) and df (documents containing it).

    A document counts its distinct terms itself, so both numbers are plain
    sums, which each task adds up before the shuffle.
    """
    every = F.transform("tokens", lambda t: F.struct(t.alias("term"), F.lit(1).alias("tf"), F.lit(0).alias("df")))
    distinct = F.transform(F.array_distinct("tokens"), lambda t: F.struct(t.alias("term"), F.lit(0).alias("tf"),
                                                                        F.lit(1).alias("df")))
    return (docs.select(F.inline(F.concat(every, distinct))).groupBy("term")
            .agg(F.sum("tf").alias("tf"), F.sum("df").alias("df")))


def vocabulary(docs: DataFrame, size: int = 500, min_df: int = 3) -> DataFrame:
    """Terms in at least ``min_df`` documents, the ``size`` with most occurrences.

    Ties go to the term first in code-point order, so the choice does not
    depend on partitioning. rank numbers the kept terms from 1.
    """
    stats = term_stats(docs).where(F.col("df") >= min_df)
    order = [F.col("tf").desc(), F.col("term").asc()]
    top = stats.orderBy(*order).limit(size)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "term", "tf", "df")


def term_counts(docs: DataFrame, vocab: DataFrame) -> DataFrame:
    """Raw counts of vocabulary terms per document: id, term, count.

    Each document is counted where it is. The vocabulary has a few hundred
    terms at most, which go to every task.
    """
    terms = [row["term"] for row in vocab.orderBy("rank").collect()]
    if not terms:
        return docs.select("id", F.lit("").alias("term"), F.lit(0).cast("long").alias("count")).limit(0)
    counted = CountVectorizerModel.from_vocabulary(terms, inputCol="tokens", outputCol="counts").transform(
        docs.select("id", "tokens"))
    rows = counted.select("id", F.posexplode(vector_to_array("counts")).alias("place", "count")).where("count > 0")
    names = F.array(*[F.lit(term) for term in terms])
    return rows.select("id", F.get(names, F.col("place")).alias("term"), F.col("count").cast("long").alias("count"))
