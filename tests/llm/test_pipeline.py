"""The corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path):
    rng = random.Random(9)
    texts = ["\n".join(" ".join("".join(rng.choice("abcdeo") for _ in range(5)) for _ in range(20)) for _ in range(6))
             for _ in range(12)]
    rows = [(k, text, "xx", f"s{k % 4}", len(text)) for k, text in enumerate(texts)]
    rows += [(50, texts[0].replace("\n", "  ").upper(), "xx", "s1", 1), (51, None, None, None, None), (52, "123", "xx", "s1", 3),
             (None, texts[1][::-1], "xx", None, 1), rows[2]]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == {*range(12), None}
    unlabelled = frame.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.identify_language(spark, unlabelled, str(tmp_path))
    assert kept.columns == frame.columns
    assert {r["doc_id"] for r in kept.collect()} == {*range(12), 50, None}
    empty = frame.where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0
