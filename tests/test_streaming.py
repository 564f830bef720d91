"""Streaming jobs over a small file-backed topic: stream equals batch, across restarts."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import random

import pytest
from pyspark.sql import types as T
from newsrelay.operators.history import versions
from newsrelay.streaming import jobs
from tests.conftest import _key, rows_of

T0 = dt.datetime(2024, 3, 1, 0, 0, 0)


def message(partition, offset, seconds, doc):
    value = None if doc is None else (doc if isinstance(doc, str) else json.dumps(doc))
    return (partition, offset, T0 + dt.timedelta(seconds=seconds), None,
            None if value is None else value.encode("utf-8"))


# made-up feed: resends, an edited title, invalid values and a late message
SEGMENTS = [
    [message(0, 1, 1, {"id": "1", "source": "a", "title": "Tin một", "author": "x"}),
     message(0, 2, 20, {"id": 2, "source": "b", "title": "Hai hai", "content": "ba"}),
     message(1, 1, 55, {"id": "x", "source": "a"}),
     message(1, 2, 60, "{broken"),
     message(1, 3, 61, None)],
    [message(0, 3, 70, {"id": "1", "source": "a", "title": "Tin sửa", "author": None}),
     message(0, 2, 20, {"id": 2, "source": "b", "title": "Hai hai", "content": "ba"}),
     message(1, 4, 5, {"id": "3", "source": None, "title": "trễ"}),
     message(0, 4, 130, {"id": "4", "source": "a", "topic": "kinh-doanh"})],
]


class _OtherCheckpoints(jobs.ServingTables):
    """The same output folders with a different (new) checkpoint folder."""

    def checkpoint(self, query: str) -> str:
        return self.path(f"_other_checkpoints/{query}")


@pytest.mark.parametrize("span", [1, 4, 1_000_000])
def test_versions_equal_a_plain_walk(spark, span):
    rng = random.Random(span)
    rows = [(rng.randrange(3), k, T0 + dt.timedelta(seconds=rng.randrange(99)), 0, rng.choice(["a", "b", None]), "s")
            for k in range(80)]
    want = []
    for one in range(3):
        latest, own = T0, []
        for _, _, arrived, _, title, _ in (r for r in rows if r[0] == one):
            latest = max(latest, arrived)
            if not own or own[-1][2] != title:
                own.append((one, len(own) + 1, title, "s", latest))
        want += [(*v, after[4] if after else None) for v, after in zip(own, [*own[1:], None])]
    frame = spark.createDataFrame(rows + rows[:9], "id long, msg_offset long, received_at timestamp, topic_partition int, "
                                                   "title string, source string")
    assert rows_of(versions(frame, ["title", "source"], span)) == sorted(want, key=_key)
