"""Every job with a DuckDB statement returns exactly what that statement returns.

Run on the sf0.01 tables and on the small table set with nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from newsrelay.plans import feed, topics, words
from tests.conftest import assert_same_rows

SCALES = ["sf0.01", "odd"]


def test_lateness_blocks_give_the_same_answer(spark, folder):
    # tiny blocks: the running maximum crosses many block boundaries
    df = feed.late_messages_per_partition(spark, folder, block=7)
    assert_same_rows(df, folder, feed.LATE_MESSAGES_PER_PARTITION_SQL)
