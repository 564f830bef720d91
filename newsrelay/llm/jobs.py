"""The corpus jobs over the tables ``documents``, ``labels`` and ``embeddings`` of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from newsrelay.llm import (bpe, exact_dedup, fill_in_middle, language_id, licenses, line_dedup, packing, shingle_join,
                           simhash, suffix_dedup, text_hashes, toxicity, vector_codes)
from newsrelay.session import staged


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def fold(parts: int) -> Column:
    """Part of the documents a row belongs to, from a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur more than once in the corpus."""
    found = suffix_dedup.remove_repeats(read(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts: the upper half of the ids arrives as a batch on a snapshot of the lower half."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    low, high = documents.agg(F.min("doc_id"), F.max("doc_id")).first()
    middle = 0 if low is None else (low + high) // 2
    new = F.coalesce(F.col("doc_id") > middle, F.lit(False))
    return exact_dedup.deduplicate(documents, documents.where(~new), documents.where(new))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of 2048 words over all documents."""
    return packing.pack(read(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from learning."""
    documents = read(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold(4) == 2, F.lit(False))
    model = language_id.fit(documents.where(~held_out))
    return language_id.identify(documents.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that it shares with an earlier one."""
    return line_dedup.remove_lines(read(spark, folder, "documents").select("doc_id", "text"))


def stated_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents state."""
    return licenses.scan(read(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the documents is held out from learning."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold(3) == 1, F.lit(False))
    model = toxicity.fit(documents, read(spark, folder, "labels").where(~held_out))
    return toxicity.score(documents.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, compared with an edited text and the next document."""
    return text_hashes.compare_with_edited(read(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most four bits."""
    return simhash.near_duplicates(read(spark, folder, "documents"), shingle_words=4, distance=4)


def token_ids(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Tokens of every document; the file defaults to word_bpe_49k.json in the folder TOKENIZER_DIR names."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode(read(spark, folder, "documents"), path)


def vector_code_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Code of every vector, its squared error, and the errors summed over the vectors of its label."""
    found, books = vector_codes.compress(read(spark, folder, "embeddings"))
    found = staged(found, "vector-codes")
    # One row for each label; written, so that Spark knows its size when it chooses the join.
    sums = staged(found.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    text = books.text() if books else ""
    return found.join(sums, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.sha2(F.lit(text), 256).alias("codebooks_sha256"))


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its middle lines moved to the end, and the text put back together."""
    found = fill_in_middle.rearrange(read(spark, folder, "documents"))
    restored = fill_in_middle.restore(F.col("output"), F.col("form"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored, 256).alias("restored_sha256"))


def overlapping_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their five-word shingles."""
    return shingle_join.similar_sets(read(spark, folder, "documents"), words=5, percent=80)
