"""Decoding and validation of message values, on hand-built messages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from newsrelay.functions import json_fields as J
from newsrelay.functions.time import archive_name, stamp_arrival
from newsrelay.operators import messages as M
from newsrelay.schemas import MESSAGE_SCHEMA

T0 = dt.datetime(2024, 3, 1, 0, 0, 0)


def feed(spark, values):
    rows = [(0, i, T0 + dt.timedelta(seconds=i), None, None if v is None else v.encode("utf-8"))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


CASES = [
    ('{"id": 7, "source": "a"}', None, 7),
    ('{"id": "8"}', None, 8),
    ('{"id": "-9"}', None, -9),
    ('{"id": "007"}', None, 7),
    ('{"id": "x"}', "bad_id", None),
    ('{"id": ""}', "bad_id", None),
    ('{"id": " 12"}', "bad_id", None),
    ('{"id": "12.0"}', "bad_id", None),
    ('{"id": "12A"}', "bad_id", None),
    ('{"id": 12.0}', "bad_id", None),
    ('{"id": 1e5}', "bad_id", None),
    ('{"id": true}', "bad_id", None),
    ('{"id": 9223372036854775808}', "bad_id", None),
    ('{"id": "9223372036854775807"}', None, 9223372036854775807),
    ('{"id": null}', "missing_id", None),
    ('{"title": "t"}', "missing_id", None),
    ('[{"id": 1}]', "not_object", None),
    ('"text"', "not_object", None),
    ('{"id": 1', "bad_json", None),
    ("", "bad_json", None),
    ('{"id": 1} x', "bad_json", None),
    ('{"id": 1}{"id": 2}', "bad_json", None),
    ('{"id": 1}, "end of message value"', "bad_json", None),
    ('{"id": 1}] x', "bad_json", None),
    ('{"id": "123\\n"}', "bad_id", None),
    (None, "null_value", None),
]


def test_reject_reasons_and_ids(spark):
    out = M.decode_messages(feed(spark, [c[0] for c in CASES])).orderBy("msg_offset")
    got = [(r["reject_reason"], r["id"]) for r in out.collect()]
    assert got == [(c[1], c[2]) for c in CASES]


def test_reasons_are_the_documented_ones():
    assert {c[1] for c in CASES if c[1]} == set(J.REJECT_REASONS)


def test_rejects_keep_raw_text(spark):
    out = M.rejected_messages(feed(spark, ['{"id": "x"}', None, '{"id": 1}'])).orderBy("msg_offset")
    assert [(r["reason"], r["raw_value"]) for r in out.collect()] == [
        ("bad_id", '{"id": "x"}'), ("null_value", None)]


def test_fields_are_typed_exactly(spark):
    values = [
        '{"id": 1, "picture_count": 3, "processed": 0, "title": " Tít\\nle ", "crawled_at": '
        '"2024-03-01T02:15:50+07:00"}',
        '{"id": 2, "picture_count": "3", "crawled_at": "2024-02-29 21:14:09"}',
        '{"id": 3, "picture_count": 3000000000, "crawled_at": "29/02/2024 22:35"}',
        '{"id": 4, "picture_count": 3.0, "crawled_at": "2024-02-29T23:46:59.611209"}',
        '{"id": 5, "title": null, "crawled_at": "2024-02-30 10:00:00", "tags": ["a"]}',
    ]
    rows = M.parsed_articles(feed(spark, values)).orderBy("id").collect()
    assert [r["picture_count"] for r in rows] == [3, None, None, None, None]
    assert rows[0]["processed"] == 0 and rows[1]["processed"] is None
    assert rows[0]["title"] == " Tít\nle "
    assert rows[4]["title"] is None
    assert [r["crawled_at"] for r in rows] == [
        dt.datetime(2024, 2, 29, 19, 15, 50), dt.datetime(2024, 2, 29, 21, 14, 9), None,
        dt.datetime(2024, 2, 29, 23, 46, 59, 611209), None]


def test_repeated_rows_count_once(spark):
    df = feed(spark, ['{"id": 1}', '{"id": 2}'])
    doubled = df.unionByName(df)
    assert M.valid_messages(doubled).count() == 2


def test_latest_and_first_per_id(spark):
    rows = [(0, 5, T0, None, b'{"id": 1, "title": "a"}'),
            (1, 3, T0 + dt.timedelta(hours=1), None, b'{"id": 1, "title": "b"}'),
            (2, 5, T0 - dt.timedelta(hours=1), None, b'{"id": 1, "title": "c"}')]
    valid = M.valid_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA), "title")
    latest = M.latest_per_id(valid, ["title", "topic_partition"], with_sends=True).first()
    first = M.first_per_id(valid, ["title"]).first()
    # greatest (offset, arrival, partition): offset 5 twice, later arrival wins
    assert (latest["title"], latest["sends"]) == ("a", 3)
    assert first["title"] == "b"


def test_archive_name_has_no_padding(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 3, 4, 5, 60),)], "t timestamp")
    assert df.select(archive_name(F.col("t"))).first()[0] == "2024_1_2_3_4_5_60.csv"


def test_stamp_arrival_uses_the_clock_given(spark):
    df = spark.createDataFrame([(1,), (2,)], "n int")
    clock = F.lit(dt.datetime(2024, 1, 1)).cast("timestamp")
    assert {r["time_received"] for r in stamp_arrival(df, clock).collect()} == {
        dt.datetime(2024, 1, 1)}
    assert len({r["time_received"] for r in stamp_arrival(df).collect()}) == 1


def test_repeated_member_name_takes_the_last_value(spark):
    from newsrelay.session import use_utc

    use_utc(spark)
    row = M.parsed_articles(feed(spark, ['{"id": 1, "title": "a", "title": "b"}'])).first()
    assert row["title"] == "b"
