"""Topic-model jobs: fit, mixtures, assignments, top terms and the article-table refresh."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrelay.functions.vectors import dominant
from newsrelay.operators import documents as D
from newsrelay.operators import store as S
from newsrelay.operators import topics as T
from newsrelay.plans.store import publish_article_table, read_article_store
from newsrelay.session import staged, use_utc
from newsrelay.sources.tables import read_feed, read_table


def topic_documents(spark: SparkSession, folder: str, before: dt.datetime | None = None) -> DataFrame:
    """Documents (id, title, tokens), written once: the fit reads them twice.

    ``before`` leaves out messages received at that time or later.
    """
    use_utc(spark)
    feed = read_feed(spark, folder)
    if before is not None:
        feed = feed.where(F.col("received_at") < F.lit(before).cast("timestamp"))
    docs = D.document_tokens(D.documents(feed, keep=("title",)))
    return staged(docs.select("id", "title", "tokens"), "topic-documents")


def fit_topic_model(spark: SparkSession, folder: str, partitions: int = T.PARTITIONS) -> DataFrame:
    """Fit the five-topic model and expose each topic's weights over the whole vocabulary."""
    return T.fit(topic_documents(spark, folder), partitions=partitions).topic_terms()


def topic_distribution(spark: SparkSession, folder: str, partitions: int = T.PARTITIONS) -> DataFrame:
    """Each article's mixture over the five topics."""
    return T.fit(topic_documents(spark, folder), partitions=partitions).topic_distribution()


def topic_top_terms(spark: SparkSession, folder: str, per_topic: int = 10, partitions: int = T.PARTITIONS) -> DataFrame:
    """The ten highest-weighted terms of each topic."""
    return T.fit(topic_documents(spark, folder), partitions=partitions).topic_terms(per_topic)


def _titled(docs: DataFrame, model: T.TopicModel) -> DataFrame:
    """id, title and topic_lda of the documents with a title."""
    titled = docs.where(F.col("title").isNotNull()).select("id", "title")
    return titled.join(T.assign(model), "id").select("id", "title", "topic_lda")


def assign_topics(spark: SparkSession, folder: str, partitions: int = T.PARTITIONS) -> DataFrame:
    """Dominant topic of each titled article under a model refitted on all articles.

    ``partitions`` is the number of tasks of each iteration of the fit: raise it with the feed.
    """
    docs = topic_documents(spark, folder)
    return _titled(docs, T.fit(docs, partitions=partitions))


def topic_model_refresh(spark: SparkSession, folder: str, partitions: int = T.PARTITIONS) -> DataFrame:
    """Refit the model, clear earlier topics and store each titled article's new topic."""
    assignments = assign_topics(spark, folder, partitions).select("id", F.col("topic_lda").cast("int").alias("topic"))
    state = S.refresh_topics(read_article_store(spark, folder), assignments, keep_metadata=True)
    return publish_article_table(spark, state)


# The earlier of the two refreshes that are compared saw messages received before this time.
EARLIER_REFRESH = dt.datetime(2024, 3, 3, tzinfo=dt.timezone.utc)


def topic_drift_between_refreshes(spark: SparkSession, folder: str, before: dt.datetime = EARLIER_REFRESH,
                                  per_topic: int = 10, partitions: int = T.PARTITIONS) -> DataFrame:
    """How many articles change topic between a refresh at ``before`` and one over all messages.

    Topic numbers mean nothing across fits, so the topics are first matched
    one to one by the top terms they share. Only those terms reach the driver.
    """
    tops, assigned = [], []
    for limit in (before, None):
        docs = topic_documents(spark, folder, limit)
        model = T.fit(docs, partitions=partitions)
        terms: list[list[str]] = [[] for _ in range(model.topics)]
        for row in model.topic_terms(per_topic).orderBy("topic", "rank").collect():
            terms[row["topic"]].append(row["term"])
        tops.append(terms)
        assigned.append(_titled(docs, model).select("id", "topic_lda"))
    shared = [[len(set(a) & set(b)) for b in tops[1]] for a in tops[0]]
    partner = T.best_matching(shared)
    matches = spark.createDataFrame(
        [(k, m, tops[0][k], tops[1][m], shared[k][m]) for k, m in enumerate(partner)],
        "first_topic int, matched_topic int, first_terms array<string>, matched_terms array<string>, shared_terms int")
    moves = (assigned[0].withColumnRenamed("topic_lda", "first_topic").join(assigned[1], "id")
             .groupBy("first_topic", "topic_lda").agg(F.count("*").alias("n")))
    changed = F.when(F.col("topic_lda") != F.col("matched_topic"), F.col("n"))
    return matches.join(moves, "first_topic", "left").groupBy(*matches.columns).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("articles"), F.coalesce(F.sum(changed), F.lit(0)).alias("changed"))


def compare_topic_counts(spark: SparkSession, folder: str, counts: tuple[int, ...] = (3, 5, 8, 12),
                         partitions: int = T.PARTITIONS) -> DataFrame:
    """Coherence and size of every topic under models with different numbers of topics.

    All models are fitted on the same written term counts.
    """
    given = T.prepare(topic_documents(spark, folder), partitions=partitions)
    models = [T.fit_prepared(given, k) for k in counts]
    sizes = [T.assign(model).groupBy(F.col("topic_lda").alias("topic")).agg(F.count("*").alias("articles"))
             .withColumn("k", F.lit(model.topics)) for model in models]
    return T.coherence(models).join(reduce(DataFrame.union, sizes), ["k", "topic"], "left").select(
        "k", "topic", "terms", "coherence", F.coalesce("articles", F.lit(0)).alias("articles"))


def dominant_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Index of the largest component of each embedding vector (the argmax rule)."""
    vectors = read_table(spark, folder, "embeddings")
    return vectors.select("vec_id", dominant(F.col("embedding")).alias("dominant"))


DOMINANT_TOPIC_SQL = """
SELECT vec_id, CASE WHEN list_max(embedding) IS NULL THEN NULL
  ELSE (list_position(embedding, list_max(embedding)) - 1)::INTEGER END AS dominant
FROM embeddings"""
