"""Topic modelling with Spark ML: term counts over a chosen vocabulary, online LDA, argmax.

The vocabulary is chosen in a DataFrame (top terms by occurrences, ties by
code point) rather than by ``CountVectorizer.fit``, whose choice among tied
terms depends on partitioning. Only that vocabulary (at most ``size`` terms)
and the fitted k x V topic matrix reach the driver.

The model's input is written to the shared folder, partitioned by id and
sorted within partitions: LDA reads it on every iteration, the written table
cuts the long lineage (an executor lost mid-fit re-reads it rather than
re-running the feed jobs), and the fixed layout plus a fixed seed make a
refit on the same data repeatable.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import LDA, LDAModel, LocalLDAModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrelay.functions.vectors import dominant
from newsrelay.operators.documents import vocabulary
from newsrelay.session import fresh_dir
from newsrelay.sinks import paths

TOPICS = 5
ITERATIONS = 100
VOCABULARY_SIZE = 500
MIN_DOCUMENTS = 3
SEED = 42
# Tasks of each LDA iteration at least. Fitted topics depend on their number, so it follows from this setting and the
# number of documents, never from the cluster.
PARTITIONS = 8
# A task of an iteration has about so many documents at most, so that a large corpus keeps every core busy.
TASK_DOCUMENTS = 50_000


@dataclass
class TopicModel:
    """A fitted model with the vocabulary it was fitted on and its scored input."""

    lda: LDAModel | None
    terms: list[str]
    features: DataFrame
    topics: int = TOPICS

    def topic_distribution(self) -> DataFrame:
        """id, the k topic weights of each document (zeros for a document without terms)."""
        if self.lda is None:
            return self.features.select("id", F.array(*[F.lit(0.0)] * self.topics).alias("topic_distribution"))
        scored = self.lda.transform(self.features)
        return scored.select("id", vector_to_array("topicDistribution").alias("topic_distribution"))

    def topic_terms(self, per_topic: int | None = None) -> DataFrame:
        """topic, rank, term, weight: the highest-weighted terms of each topic.

        Weights are each topic's normalised term weights (summing to 1 over
        the vocabulary).
        """
        if self.lda is None:
            return self.features.sparkSession.createDataFrame(
                [], "topic int, rank int, term string, weight double")
        per_topic = per_topic or len(self.terms)
        described = self.lda.describeTopics(per_topic)
        vocab = F.array(*[F.lit(t) for t in self.terms])
        ranked = described.select(
            F.col("topic").cast("int").alias("topic"),
            F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("pos", "tw"))
        return ranked.select(
            "topic", (F.col("pos") + 1).cast("int").alias("rank"),
            F.element_at(vocab, F.col("tw.termIndices") + 1).alias("term"),
            F.col("tw.termWeights").cast("double").alias("weight"))


def model_input(docs: DataFrame, terms: list[str], partitions: int = PARTITIONS) -> DataFrame:
    """Raw term-count vectors, laid out by id and written to the shared folder for the iterations.

    Writing a table cuts the lineage as a checkpoint would. Every iteration
    is one Spark job over the files read back. Rows keep their sorted order
    within each file, which makes refits on the same data repeatable. A
    corpus of more than TASK_DOCUMENTS for each of ``partitions`` gets more.
    """
    spark = docs.sparkSession
    partitions = max(partitions, -(-docs.count() // TASK_DOCUMENTS))
    vectorizer = CountVectorizerModel.from_vocabulary(terms, inputCol="tokens",
                                                      outputCol="features")
    vectors = vectorizer.transform(docs.select("id", "tokens")).select("id", "features")
    shuffled = vectors.repartition(partitions, "id")
    path = fresh_dir(spark, "topic-model-input")
    shuffled.sortWithinPartitions("id").write.parquet(path)
    return spark.read.parquet(path)


@dataclass
class ModelInput:
    """What models are fitted on: the chosen terms and each document's counts of them."""

    terms: list[str]
    features: DataFrame


def prepare(docs: DataFrame, size: int = VOCABULARY_SIZE, min_df: int = MIN_DOCUMENTS,
            partitions: int = PARTITIONS) -> ModelInput:
    """Choose the vocabulary of documents (id, tokens) and write their term counts, for one fit or several."""
    terms = [r["term"] for r in vocabulary(docs, size, min_df).orderBy("rank").collect()]
    return ModelInput(terms, model_input(docs, terms, partitions) if terms else docs.select("id"))


def fit_prepared(given: ModelInput, k: int = TOPICS, max_iter: int = ITERATIONS, seed: int = SEED) -> TopicModel:
    """Fit online variational LDA (raw counts, fixed seed)."""
    if not given.terms:  # nothing to tell topics apart by: every mixture is zero
        return TopicModel(None, given.terms, given.features, k)
    lda = LDA(k=k, maxIter=max_iter, optimizer="online", seed=seed,
              featuresCol="features", topicDistributionCol="topicDistribution")
    # Left uncached on purpose: for an uncached input the online fit caches its own
    # converted copy for the iterations and releases it afterwards.
    return TopicModel(lda.fit(given.features), given.terms, given.features, k)


def fit(docs: DataFrame, k: int = TOPICS, max_iter: int = ITERATIONS, seed: int = SEED,
        size: int = VOCABULARY_SIZE, min_df: int = MIN_DOCUMENTS,
        partitions: int = PARTITIONS) -> TopicModel:
    """Choose a vocabulary and fit a model on documents (id, tokens)."""
    return fit_prepared(prepare(docs, size, min_df, partitions), k, max_iter, seed)


def save(model: TopicModel, path: str) -> None:
    """Write a model with its vocabulary to a new folder."""
    spark = model.features.sparkSession
    if model.lda is not None:
        model.lda.save(f"{path}/lda")
    terms = spark.createDataFrame(list(enumerate(model.terms)), "place int, term string")
    terms.withColumn("topics", F.lit(model.topics)).coalesce(1).write.parquet(f"{path}/terms")


class SavedModel:
    """A stored model, ready to give topics to documents that it was not fitted on."""

    def __init__(self, spark: SparkSession, path: str):
        self.terms = [row["term"] for row in spark.read.parquet(f"{path}/terms").orderBy("place").collect()]
        self.lda = LocalLDAModel.load(f"{path}/lda") if paths.exists(spark, f"{path}/lda") else None

    def assign(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``topic``: the dominant topic of its tokens, 0 without a term of the vocabulary.

        Each document is judged by its own term counts, whatever else is in the table.
        """
        if self.lda is None:
            return docs.withColumn("topic", F.lit(0))
        vectorizer = CountVectorizerModel.from_vocabulary(self.terms, inputCol="tokens", outputCol="_features")
        scored = self.lda.setFeaturesCol("_features").setTopicDistributionCol("_mixture").transform(vectorizer.transform(docs))
        return scored.withColumn("topic", dominant(vector_to_array("_mixture"))).drop("_features", "_mixture")


def assign(model: TopicModel) -> DataFrame:
    """id and topic_lda: the dominant topic of each document (0 when it has no terms)."""
    dist = model.topic_distribution()
    return dist.select("id", F.coalesce(dominant(F.col("topic_distribution")), F.lit(0))
                       .alias("topic_lda"))


def best_matching(shared: list[list[int]]) -> list[int]:
    """For each row, the column it is matched with, one to one, so that the matched cells sum to the most.

    Works through the sets of columns already taken, which suits the few
    topics of a model (about fifteen at most).
    """
    best = {0: (0, [])}
    for row in shared:
        following: dict[int, tuple[int, list[int]]] = {}
        for taken, (total, chosen) in best.items():
            for column, value in enumerate(row):
                key = taken | 1 << column
                if key != taken and (key not in following or following[key][0] < total + value):
                    following[key] = (total + value, [*chosen, column])
        best = following
    return next(iter(best.values()))[1]


def coherence(models: list[TopicModel], per_topic: int = 10) -> DataFrame:
    """(k, topic, terms, coherence): how often the top terms of a topic stand in the same documents.

    Coherence sums ln((both + 1) / first) over the pairs of a topic's terms,
    where ``first`` documents hold the higher-weighted term and ``both`` hold
    the two. A document counts once for each topic, by the combination of top
    terms that it holds, so only these counts are shuffled. All models must
    have been fitted on the same input.
    """
    features, terms = models[0].features, models[0].terms
    spark = features.sparkSession
    tops = [(model.topics, row["topic"], [int(x) for x in row["termIndices"]]) for model in models if model.lda
            for row in model.lda.describeTopics(per_topic).collect()]
    if not tops:
        tops = [(model.topics, topic, []) for model in models for topic in range(model.topics)]
        held = spark.createDataFrame([], "k int, topic int, held int, documents bigint")
    else:
        counts = vector_to_array("features")
        masks = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(topic).alias("topic"), sum(
            (F.when(F.get("counts", F.lit(x)) > 0, 1 << place).otherwise(0) for place, x in enumerate(top)), F.lit(0))
            .alias("held")) for k, topic, top in tops])
        held = (features.select(counts.alias("counts")).select(F.inline(masks)).groupBy("k", "topic", "held")
                .agg(F.count("*").alias("documents")))
    size = min(per_topic, len(terms))
    pairs = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in range(size) for b in range(a + 1, size)]
    rows = spark.createDataFrame([(k, topic, [terms[x] for x in top]) for k, topic, top in tops],
                                 "k int, topic int, terms array<string>")
    if not pairs:
        return rows.withColumn("coherence", F.lit(0.0))

    def holding(*places: str):
        bits = sum((F.getbit("held", place) for place in places), F.lit(0))
        return F.sum(F.when(bits == len(places), F.col("documents")).otherwise(0))

    scores = (held.select("*", F.inline(F.array(*pairs))).groupBy("k", "topic", "a", "b")
              .agg(holding("a", "b").alias("both"), holding("a").alias("first"))
              .groupBy("k", "topic").agg(F.sum(F.log((F.col("both") + 1) / F.col("first"))).alias("coherence")))
    return rows.join(scores, ["k", "topic"], "left").select("k", "topic", "terms", F.coalesce("coherence", F.lit(0.0))
                                                            .alias("coherence"))
