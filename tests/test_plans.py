"""Physical plans: native expressions only, one parse per message, pushed filters, top-k nodes."""

from __future__ import annotations

from newsrelay.plans import dashboard, feed, store, words


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_runs_without_python_and_parses_once(spark, folder):
    plan = plan_of(feed.source_window_counts(spark, folder))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("parseJson") == 1
    assert "ReadSchema: struct<topic_partition:int,msg_offset:bigint,received_at:timestamp," \
           "msg_value:binary>" in feed.source_window_counts(spark, folder)._jdf.queryExecution() \
        .explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_store_filter_reaches_the_scan(spark, folder):
    text = store.labelled_article_ids(spark, folder)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedFilters: [IsNotNull(topic), GreaterThan(topic,-1)]" in text
    assert "ReadSchema: struct<id:bigint,topic:int>" in text


def test_top_k_operators(spark, folder):
    assert "TakeOrderedAndProject" in plan_of(words.top_words(spark, folder))
    assert "WindowGroupLimit" in plan_of(dashboard.articles_per_topic(spark, folder))
