"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before has written, so a lost executor or a
restarted run never goes back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from newsrelay.llm import language_id, line_dedup, packing, simhash, suffix_dedup
from newsrelay.session import staged


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in no language: null or empty texts and texts without a letter."""
    model = language_id.fit(docs)
    if model.families is None:
        # Without labelled texts no language can be told from another, but text is still text.
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(docs, model)
    return found.where(F.col("lang_pred") != language_id.UNKNOWN).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts lines that an earlier document has; a document without any text left goes."""
    return with_length(line_dedup.remove_lines(docs), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates; rows without an id stay."""
    groups = simhash.near_duplicates(docs, shingle_words=4, distance=4)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    one = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return one.select(docs.columns).union(docs.where("doc_id is null"))


def drop_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts strings of 200 bytes that occur more than once; halves of characters at the cuts go too."""
    found = suffix_dedup.remove_repeats(docs)
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(
        F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", ""))
    return with_length(found.withColumn("text", text), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs all words of all documents into sequences of 2048 words."""
    return packing.pack(docs)


def with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Documents that still have text, with their new length."""
    return docs.where(F.trim("text") != "").withColumn("n_chars", F.length("text").cast("bigint")).select(columns)


STAGES = [
    ("language", identify_language),
    ("lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("repeated strings", drop_repeated_strings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
