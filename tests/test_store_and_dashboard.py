"""Keyed-table maintenance and dashboard rules on hand-built tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from newsrelay.functions.vectors import dominant
from newsrelay.operators import counts as C
from newsrelay.operators import dashboard as B
from newsrelay.operators import store as S
from newsrelay.schemas import ARTICLE_TABLE_SCHEMA
from newsrelay.session import fresh_dir
from newsrelay.sinks import versioned
from tests.conftest import rows_of


def article(spark, rows):
    return spark.createDataFrame(rows, ARTICLE_TABLE_SCHEMA)


def test_upsert_overwrites_with_null_and_keeps_other_columns(spark):
    target = article(spark, [(1, "au", "t", "u", "s", 3), (2, "b", "t2", "u2", "s2", None)])
    updates = spark.createDataFrame([(1, None), (9, "new")], "id long, author string")
    got = {r["id"]: r.asDict() for r in S.upsert_columns(target, updates).collect()}
    assert got[1]["author"] is None and got[1]["topic"] == 3 and got[1]["title"] == "t"
    assert got[2]["author"] == "b"
    assert got[9] == {"id": 9, "author": "new", "title": None, "url": None, "source": None,
                      "topic": None}


def test_delete_where_null_does_not_match(spark):
    target = article(spark, [(1, None, None, None, None, None), (2, None, None, None, None, -1),
                             (3, None, None, None, None, 0)])
    kept = S.delete_where(target, S.is_labelled(F.col("topic")))
    assert sorted(r["id"] for r in kept.collect()) == [1, 2]


def test_refresh_twice_keeps_metadata(spark):
    target = article(spark, [(1, "a", "t", "u", "s", 2), (2, "b", "t", "u", "s", None)])
    assign = spark.createDataFrame([(1, 4), (3, 0)], "id long, topic int")
    once = S.refresh_topics(target, assign)
    twice = S.refresh_topics(once, assign)
    got = {r["id"]: (r["author"], r["topic"]) for r in twice.collect()}
    assert got == {1: ("a", 4), 2: ("b", None), 3: (None, 0)}
    deleting = {r["id"]: (r["author"], r["topic"])
                 for r in S.refresh_topics(target, assign, keep_metadata=False).collect()}
    assert deleting == {1: (None, 4), 2: ("b", None), 3: (None, 0)}


def test_latest_label_wins_and_bad_lines_are_skipped(spark):
    lines = spark.createDataFrame([(1, 5, 2), (2, 5, 7), (3, None, 1), (4, 6, None)],
                                  "line_no long, id long, topic int")
    assert {(r["id"], r["topic"]) for r in S.latest_labels(lines).collect()} == {(5, 7)}
    assert S.skipped_label_lines(lines).count() == 2


def test_topic_summary_more_conditions(spark):
    rows = [(i, None, None, None, None, t) for i, t in
            enumerate([0] * 4 + [1] * 5 + [2] * 6)]
    got = {r["topic"]: (r["shown"], r["is_full"], r["has_more"])
           for r in B.group_summary(article(spark, rows), "topic").collect()}
    assert got == {0: (4, False, False), 1: (5, True, False), 2: (5, True, True)}


def test_first_per_group_includes_null_topic(spark):
    rows = [(i, None, f"t{i}", None, None, None if i % 2 else 1) for i in range(1, 15)]
    got = B.first_per_group(article(spark, rows), "topic", "id", 5, "title").collect()
    by_topic = {}
    for r in got:
        by_topic.setdefault(r["topic"], []).append(r["id"])
    assert by_topic == {None: [1, 3, 5, 7, 9], 1: [2, 4, 6, 8, 10]}


def test_recent_bounds_are_inclusive(spark):
    now = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    stamps = [dt.datetime(2024, 3, 2, 23, 59, 59), dt.datetime(2024, 3, 3),
              dt.datetime(2024, 3, 4, 0, 0, 0, 500000), dt.datetime(2024, 3, 4, 0, 0, 1)]
    df = spark.createDataFrame([(str(i), t, 1) for i, t in enumerate(stamps)],
                               "source string, window_start timestamp, count long")
    assert sorted(r["source"] for r in B.recent(df, now).collect()) == ["1"]


def test_window_boundaries(spark):
    base = dt.datetime(2024, 3, 1, 0, 0, 0)
    stamps = [base, base + dt.timedelta(seconds=49, microseconds=999999),
              base + dt.timedelta(seconds=50)]
    df = spark.createDataFrame([("s", t) for t in stamps], "source string, received_at timestamp")
    got = sorted((r["window_start"], r["count"]) for r in C.window_counts(df).collect())
    assert got == [(base, 2), (base + dt.timedelta(seconds=50), 1)]


def test_chart_series_null_label_first(spark):
    df = spark.createDataFrame([("b", 2), (None, 1), ("a", 3)], "source string, count long")
    row = B.chart_series(df, "source", "count").first()
    assert row["labels"] == [None, "a", "b"] and row["values"] == [1, 3, 2]
    empty = B.chart_series(df.where("false"), "source", "count").first()
    assert empty["labels"] == [] and empty["values"] == []


def test_dominant_position(spark):
    df = spark.createDataFrame([([0.1, 0.45, 0.45],), ([0.0, 0.0],), ([],), (None,),
                                ([None, 2.0, float("nan")],)], "v array<double>")
    assert [r[0] for r in df.select(dominant(F.col("v"))).collect()] == [1, 0, None, None, 2]


def test_versions_are_complete_and_idempotent(spark):
    table = fresh_dir(spark, "versions-test")
    schema = ARTICLE_TABLE_SCHEMA
    assert versioned.read_current(spark, table, schema).count() == 0
    versioned.publish(article(spark, [(1, "a", None, None, None, None)]), table)
    versioned.publish(article(spark, [(2, "b", None, None, None, None)]), table, number=5)
    versioned.publish(article(spark, [(3, "c", None, None, None, None)]), table, number=5)
    assert [r["id"] for r in versioned.read_current(spark, table, schema).collect()] == [2]


def test_fill_missing_text_keeps_numeric_nulls(spark):
    df = article(spark, [(1, None, "t", None, None, None)])
    row = S.fill_missing_text(df).first()
    assert (row["author"], row["url"], row["topic"]) == ("", "", None)


def test_dashboard_sections_equal_their_own_jobs(spark, folder):
    from newsrelay.plans import dashboard, words

    rows = dashboard.dashboard_refresh(spark, folder)
    parts = {"articles": dashboard.articles_per_topic, "source_counts": dashboard.recent_source_counts,
             "trending_words": words.recent_trending_words, "top_words": words.top_words}
    for section, job in parts.items():
        want = job(spark, folder)
        names = [name for name in want.columns if name in rows.columns]
        assert rows_of(rows.where(F.col("section") == section).select(*names)) == rows_of(want.select(*names))
