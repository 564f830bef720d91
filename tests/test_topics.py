"""LDA invariants: mixture shape, empty documents, argmax, planted clusters."""

from __future__ import annotations

import collections
import itertools
import math
import random

from pyspark.sql import functions as F

from newsrelay.operators import topics as T
from newsrelay.plans import topics
from tests.conftest import data_dir


def planted(spark, groups=5, per_group=60, seed=3):
    rng = random.Random(seed)
    rows = []
    for g in range(groups):
        vocab = [f"g{g}w{i}" for i in range(15)]
        for j in range(per_group):
            rows.append((g * 1000 + j, [rng.choice(vocab) for _ in range(40)], g))
    rows.append((99_999, [], -1))  # a document without any vocabulary term
    return spark.createDataFrame(rows, "id long, tokens array<string>, group int")


def test_mixtures_sum_to_one_and_empty_document_is_zero(spark):
    docs = planted(spark)
    model = T.fit(docs.select("id", "tokens"), max_iter=40, size=100)
    dist = {r["id"]: r["topic_distribution"] for r in model.topic_distribution().collect()}
    assert len(dist) == docs.count()
    for doc_id, weights in dist.items():
        assert len(weights) == 5 and all(w >= 0 for w in weights)
        if doc_id == 99_999:
            assert weights == [0.0] * 5
        else:
            assert abs(sum(weights) - 1) < 1e-6
    assigned = {r["id"]: r["topic_lda"] for r in T.assign(model).collect()}
    assert assigned[99_999] == 0
    for doc_id, weights in dist.items():
        if doc_id != 99_999:
            assert assigned[doc_id] == max(range(5), key=lambda k: (weights[k], -k))

    # planted clusters come back, up to relabelling
    groups = {r["id"]: r["group"] for r in docs.collect()}
    hits = 0
    by_group = collections.defaultdict(collections.Counter)
    for doc_id, topic in assigned.items():
        if groups[doc_id] >= 0:
            by_group[groups[doc_id]][topic] += 1
    for counter in by_group.values():
        hits += counter.most_common(1)[0][1]
    assert hits / sum(sum(c.values()) for c in by_group.values()) >= 0.8

    terms = model.topic_terms(10)
    assert terms.count() == 50
    per_topic = terms.groupBy("topic").agg(F.count_distinct("term").alias("n")).collect()
    assert all(r["n"] == 10 for r in per_topic)
    full = model.topic_terms().groupBy("topic").agg(F.sum("weight").alias("w")).collect()
    assert all(abs(r["w"] - 1) < 1e-6 for r in full)


def test_refit_on_same_input_is_repeatable(spark):
    docs = planted(spark, per_group=20).select("id", "tokens")
    a = {r["id"]: r["topic_lda"] for r in T.assign(T.fit(docs, max_iter=10, size=50)).collect()}
    b = {r["id"]: r["topic_lda"] for r in T.assign(T.fit(docs, max_iter=10, size=50)).collect()}
    assert a == b


def test_without_a_vocabulary_every_mixture_is_zero(spark):
    docs = spark.createDataFrame([(1, ["a"]), (2, ["b"])], "id long, tokens array<string>")
    model = T.fit(docs)
    assert {tuple(r["topic_distribution"]) for r in model.topic_distribution().collect()} == {(0.0,) * 5}
    assert {r["topic_lda"] for r in T.assign(model).collect()} == {0}
    assert model.topic_terms().count() == 0


def test_saved_model_gives_the_same_topics(spark, tmp_path):
    docs = planted(spark, per_group=20).select("id", "tokens")
    model = T.fit(docs, max_iter=10, size=50)
    T.save(model, str(tmp_path / "model"))
    saved = T.SavedModel(spark, str(tmp_path / "model"))
    assert saved.terms == model.terms
    fitted = {r["id"]: r["topic_lda"] for r in T.assign(model).collect()}
    assert {r["id"]: r["topic"] for r in saved.assign(docs).collect()} == fitted
    alone = saved.assign(docs.where("id = 1003")).first()  # whatever else is in the table
    assert alone["topic"] == fitted[1003]

    T.save(T.fit(docs.limit(1)), str(tmp_path / "empty"))
    assert T.SavedModel(spark, str(tmp_path / "empty")).assign(docs.limit(3)).select("topic").distinct().collect() == [(0,)]


def test_best_matching_equals_all_orders():
    rng = random.Random(1)
    for size in (1, 2, 5):
        for _ in range(50):
            shared = [[rng.randint(0, 4) for _ in range(size)] for _ in range(size)]
            found = T.best_matching(shared)
            assert sorted(found) == list(range(size))
            assert sum(shared[k][m] for k, m in enumerate(found)) == max(
                sum(shared[k][m] for k, m in enumerate(order)) for order in itertools.permutations(range(size)))


def test_coherence_equals_plain_counts(spark):
    docs = planted(spark, per_group=15).select("id", "tokens")
    given = T.prepare(docs, size=60)
    models = [T.fit_prepared(given, k, max_iter=5) for k in (2, 4)]
    held = [set(r["tokens"]) for r in docs.collect()]
    found = T.coherence(models, per_topic=6).collect()
    assert sorted((r["k"], r["topic"]) for r in found) == [(k, t) for k in (2, 4) for t in range(k)]
    for row in found:
        want = sum(math.log((sum({a, b} <= x for x in held) + 1) / sum(a in x for x in held))
                   for a, b in itertools.combinations(row["terms"], 2))
        assert len(row["terms"]) == 6 and abs(row["coherence"] - want) < 1e-9
    empty = T.coherence([T.fit_prepared(T.prepare(docs.limit(1)), 3)])
    assert [(r["terms"], r["coherence"]) for r in empty.collect()] == [([], 0.0)] * 3


def test_drift_and_comparison_cover_all_articles(spark):
    folder = data_dir("sf0.001")
    titled = topics.topic_documents(spark, folder).where("title is not null").select("id")
    earlier = topics.topic_documents(spark, folder, topics.EARLIER_REFRESH).where("title is not null").select("id")
    drift = topics.topic_drift_between_refreshes(spark, folder).orderBy("first_topic").collect()
    assert [r["first_topic"] for r in drift] == sorted(r["matched_topic"] for r in drift) == list(range(5))
    assert sum(r["articles"] for r in drift) == titled.join(earlier, "id").count()
    assert all(0 <= r["changed"] <= r["articles"] for r in drift)
    assert all(r["shared_terms"] == len(set(r["first_terms"]) & set(r["matched_terms"])) for r in drift)
    compared = topics.compare_topic_counts(spark, folder, (3, 5)).collect()
    n = topics.topic_documents(spark, folder).count()
    assert {k: sum(r["articles"] for r in compared if r["k"] == k) for k in (3, 5)} == {3: n, 5: n}


def test_a_large_corpus_is_fitted_by_more_tasks(spark, monkeypatch):
    docs = spark.createDataFrame([(k, ["a", "b"]) for k in range(90)], "id long, tokens array<string>")
    assert len(T.model_input(docs, ["a", "b"], 4).inputFiles()) == 4
    monkeypatch.setattr(T, "TASK_DOCUMENTS", 10)
    assert len(T.model_input(docs, ["a", "b"], 4).inputFiles()) == 9
