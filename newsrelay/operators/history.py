"""Versions of a row over time, from the messages that set its values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER = ["msg_offset", "received_at", "topic_partition"]


def versions(messages: DataFrame, values: Sequence[str], span: int = 1_000_000) -> DataFrame:
    """One row per id and version: id, version (from 1), ``values``, valid_from, valid_to.

    An id's messages are in order of (offset, arrival, partition). Each that
    differs in ``values`` from the one before starts a version, NULL being
    equal to NULL. It holds from the latest arrival seen by then until the
    next version, the last without end. Repeated messages change nothing.

    Messages are compared within stretches of ``span`` offsets, and each
    stretch knows how the one before it ended, so an id with very many
    messages is spread over many tasks.
    """
    rows = messages.select("id", *ORDER, F.struct(*values).alias("now"), F.floor(F.col("msg_offset") / span).alias("stretch"))
    ends = rows.groupBy("id", "stretch").agg(F.max_by("now", F.struct(*ORDER)).alias("last"),
                                             F.max("received_at").alias("latest"))
    earlier = Window.partitionBy("id").orderBy("stretch")
    ends = ends.select("id", "stretch", F.lag("last").over(earlier).alias("last"),
                       F.max("latest").over(earlier.rowsBetween(Window.unboundedPreceding, -1)).alias("latest"))
    inside = Window.partitionBy("id", "stretch").orderBy(*ORDER)
    so_far = F.max("received_at").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = rows.join(ends, ["id", "stretch"]).select(
        "id", *ORDER, "now", F.coalesce(F.lag("now").over(inside), "last").alias("before"),
        F.greatest(so_far, "latest").alias("valid_from"))
    starts = found.where(F.col("before").isNull() | ~F.col("now").eqNullSafe(F.col("before")))
    by_id = Window.partitionBy("id").orderBy(*ORDER)
    return starts.select("id", F.row_number().over(by_id).cast("long").alias("version"), "now.*", "valid_from",
                         F.lead("valid_from").over(by_id).alias("valid_to"))
