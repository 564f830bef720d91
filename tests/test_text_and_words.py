"""Tokens, article text, word counts and top-k on hand-built rows."""

from __future__ import annotations

import collections
import random
import unicodedata

from pyspark.sql import functions as F

from newsrelay.functions.text import article_text, shrink, tokens
from newsrelay.operators import documents as D
from newsrelay.operators import words as W


def test_tokens_keep_diacritics_case_and_form(spark):
    nfd = unicodedata.normalize("NFD", "Nội")
    df = spark.createDataFrame([("Hà Nội, COVID-19 2024!",), (f"x\t{nfd}\r\nb\x0b\x0cc",),
                                (None,), ("  ..  ",)], "t string")
    got = [r[0] for r in df.select(tokens(F.col("t"))).collect()]
    assert got == [["Hà", "Nội", "COVID"], ["x", nfd, "b", "c"], [], []]


def test_article_text_null_rules(spark):
    df = spark.createDataFrame([("T", None, "c"), (None, "x", "c"), ("T", "x", None)],
                               "title string, content string, topic string")
    got = [r[0] for r in df.select(article_text(F.col("title"), F.col("content"),
                                                F.col("topic"))).collect()]
    assert got == ["T  c", None, None]


def test_top_k_ties_by_code_point(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 3), ("Z", 1), ("d", 3), ("e", 3),
                                ("f", 3)], "word string, count long")
    got = [(r["rank"], r["word"]) for r in W.top_k(df, 5).collect()]
    assert got == [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, "e")]


def test_heavy_hitters_error_bound(spark):
    rng = random.Random(7)
    vocab = [f"w{i}" for i in range(3000)]
    weights = [1.0 / (i + 1) for i in range(len(vocab))]
    words = rng.choices(vocab, weights=weights, k=60_000)
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(6)
    est = {r["word"]: r["est_count"] for r in W.heavy_hitters(df, 20, tracked=800).collect()}
    true = collections.Counter(words)
    bound = len(words) / 100
    for word, count in true.most_common(20):
        assert abs(est.get(word, 0) - count) <= bound


def test_stop_words_ignore_case_and_trim(spark):
    docs = spark.createDataFrame([(1, ["Bồn", "ợi", "hồ", "BỒN"]), (2, [])],
                                 "id long, tokens array<string>")
    stops = spark.createDataFrame([(" bồn ",), ("",), ("HỒ",), ("hồ",)], "word string")
    got = {r["id"]: r["tokens"] for r in D.remove_stop_words(docs, stops).collect()}
    assert got == {1: ["ợi"], 2: []}


def test_vocabulary_requires_three_documents(spark):
    docs = spark.createDataFrame(
        [(1, ["a"] * 10), (2, ["a", "b"]), (3, ["b", "c"]), (4, ["b", "c"]), (5, ["c"])],
        "id long, tokens array<string>")
    got = [(r["rank"], r["term"], r["tf"], r["df"]) for r in D.vocabulary(docs).collect()]
    assert got == [(1, "b", 3, 3), (2, "c", 3, 3)]


def test_text_without_category_and_shrink(spark):
    df = spark.createDataFrame([("T", None, "c"), ("  a \t\n b  ", "x", None)],
                               "title string, content string, topic string")
    got = [r[0] for r in df.select(article_text(F.col("title"), F.col("content"), None)).collect()]
    assert got == ["T ", "  a \t\n b   x"]
    assert [r[0] for r in df.select(shrink(F.col("title"))).collect()] == ["T", "a b"]


def test_compounds_are_compared_with_chance(spark):
    texts = [["Hà", "Nội", "và", "Hà", "Nội"], ["Hà", "Nội"], ["và"], [], ["Nội", "Hà"]]
    pairs = W.neighbour_counts(spark.createDataFrame([(t,) for t in texts], "tokens array<string>"))
    found = {(r["first"], r["second"]): (r["count"], r["strength"]) for r in W.compounds(pairs, 3).collect()}
    # Six pairs in all; Hà starts three of them and Nội ends the same three.
    assert found == {("Hà", "Nội"): (3, 3 * 6 / (3 * 3))}
    assert len(W.compounds(pairs, 1).collect()) == 4
    assert W.compounds(pairs.where("false")).count() == 0
