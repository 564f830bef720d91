"""Keyed-table maintenance as DataFrame functions: upsert, delete, topic refresh, labels.

Keyed writes follow last-writer-wins semantics per key. Each function
returns the whole new table state; ``sinks.versioned.publish`` stores it as
one complete version. Joins are on the key, which is unique on both sides,
so they shuffle evenly; a small update side is broadcast by adaptive
execution when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsrelay.schemas import ARTICLE_METADATA


def upsert_columns(target: DataFrame, updates: DataFrame, key: str = "id") -> DataFrame:
    """Overwrite the columns ``updates`` supplies, even with NULL; keep the others.

    Keys only in ``updates`` are inserted with NULL in the columns it lacks.
    ``updates`` must hold one row per key.
    """
    supplied = [c for c in updates.columns if c != key]
    old = target.alias("old")
    new = updates.withColumn("_matched", F.lit(True)).alias("new")
    joined = old.join(new, F.col(f"old.{key}") == F.col(f"new.{key}"), "full_outer")
    cols = [F.coalesce(F.col(f"new.{key}"), F.col(f"old.{key}")).alias(key)]
    for name in target.columns:
        if name == key:
            continue
        if name in supplied:
            cols.append(F.when(F.col("new._matched"), F.col(f"new.{name}"))
                        .otherwise(F.col(f"old.{name}")).alias(name))
        else:
            cols.append(F.col(f"old.{name}").alias(name))
    return joined.select(*cols)


def delete_where(target: DataFrame, predicate: Column) -> DataFrame:
    """Remove whole rows matching ``predicate``; a NULL predicate does not match."""
    return target.where(~F.coalesce(predicate, F.lit(False)))


def is_labelled(topic: Column) -> Column:
    """A stored topic counts as an assignment when it is greater than -1."""
    return topic > F.lit(-1)


def labelled_ids(article: DataFrame) -> DataFrame:
    return article.where(is_labelled(F.col("topic"))).select("id")


def usable_label_lines(labels: DataFrame) -> DataFrame:
    return labels.where(F.col("id").isNotNull() & F.col("topic").isNotNull())


def skipped_label_lines(labels: DataFrame) -> DataFrame:
    """Label lines that cannot be applied: NULL id or NULL topic."""
    return labels.where(F.col("id").isNull() | F.col("topic").isNull())


def latest_labels(labels: DataFrame) -> DataFrame:
    """Per id, the topic of its usable line with the greatest line number."""
    return (usable_label_lines(labels).groupBy("id")
            .agg(F.max_by("topic", "line_no").alias("topic")))


def clear_topics(article: DataFrame) -> DataFrame:
    return article.withColumn("topic", F.lit(None).cast("int"))


def refresh_topics(article: DataFrame, assignments: DataFrame,
                   keep_metadata: bool = True) -> DataFrame:
    """Replace every earlier topic assignment by ``assignments`` (id, topic).

    With ``keep_metadata`` all topics are cleared and the new ones upserted,
    so metadata survives any number of refreshes. Without it, labelled rows
    are deleted whole first and reassigned ids come back with NULL metadata
    (for tables maintained that way).
    """
    if keep_metadata:
        base = clear_topics(article)
    else:
        base = delete_where(article, is_labelled(F.col("topic")))
    return upsert_columns(base, assignments.select("id", "topic"))


def stale_columns(stored: DataFrame, latest: DataFrame, key: str = "id") -> DataFrame:
    """Stored rows whose metadata differs from ``latest``; ``changed`` names the columns.

    Values compare exactly and NULL equals only NULL.
    """
    old = stored.alias("s")
    new = latest.alias("n")
    joined = old.join(new, F.col(f"s.{key}") == F.col(f"n.{key}"))
    flags = [F.when(~F.col(f"s.{c}").eqNullSafe(F.col(f"n.{c}")), F.lit(c))
             for c in ARTICLE_METADATA]
    changed = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return (joined.select(F.col(f"s.{key}").alias(key), changed.alias("changed"))
            .where(F.size("changed") > 0))


def fill_missing_text(df: DataFrame) -> DataFrame:
    """Missing text becomes the empty string before a write to a store without NULL text;
    numeric NULLs stay NULL."""
    return df.fillna("")
