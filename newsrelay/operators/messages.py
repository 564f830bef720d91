"""Decode, validate and de-duplicate feed messages.

A message is identified by its (topic_partition, msg_offset) pair; a reader
that re-delivers a stretch produces identical copies, so one copy per pair is
kept. A message is valid when its value is UTF-8 JSON of one object whose id
is a JSON integer, or a JSON string of ASCII digits with an optional leading
minus, within the 64-bit range. Invalid messages are not dropped silently:
``rejected_messages`` keeps them, each with the first reason that applies.

Copies of a pair are identical rows, so keeping any one row per pair is
exact. De-duplication shuffles on the pair alone, which is uniformly spread
(offsets are unique within a partition) and cheap to hash however long the
article text is; it never concentrates on a hot key. Callers project the
fields they need first, so the shuffle carries only those, and invalid
messages are filtered out before it.

The value is parsed inside a one-element ``explode``. The parsed document is
then a generator output, which Catalyst cannot substitute back into filters
pushed below it, so a validity filter evaluates on the parsed document
instead of re-parsing the value once per use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsrelay.functions import json_fields as J
from newsrelay.schemas import ARTICLE_FIELDS

PAIR = ["topic_partition", "msg_offset"]


def with_document(df: DataFrame, value: str = "msg_value") -> DataFrame:
    """``df`` plus ``_doc``, its value parsed once per row as VARIANT (NULL if not JSON)."""
    wrapped = df.select("*", F.explode(F.array(J.parse_wrapped(F.col(value)))).alias("_wrapped"))
    return wrapped.select(*df.columns, F.explode(F.array(J.only_value(F.col("_wrapped")))).alias("_doc"))


def decode_messages(feed: DataFrame) -> DataFrame:
    """Every feed row with its typed fields and ``reject_reason`` (NULL when valid).

    Fields: missing or JSON null gives NULL; strings are exact; picture_count
    and processed only as JSON integers within 32-bit range; crawled_at only in
    the accepted timestamp forms, converted to UTC.
    """
    parsed = with_document(feed.select(*PAIR, "received_at", "msg_value"))
    return parsed.select(*PAIR, "received_at", "msg_value", *article_columns("msg_value"))


def article_columns(value: str) -> list[Column]:
    """``reject_reason`` and the typed fields of rows that ``with_document`` has parsed."""
    doc = F.col("_doc")
    fields: list[Column] = [J.reject_reason(F.col(value), doc).alias("reject_reason"), J.id_member(doc).alias("id")]
    for name in ARTICLE_FIELDS[1:]:
        if name in ("picture_count", "processed"):
            fields.append(J.int_member(doc, name).alias(name))
        elif name == "crawled_at":
            fields.append(J.parse_timestamp_text(J.text_member(doc, name)).alias(name))
        else:
            fields.append(J.text_member(doc, name).alias(name))
    return fields


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per (topic_partition, msg_offset); copies of a pair are identical rows."""
    return df.dropDuplicates(PAIR)


def valid_rows(feed: DataFrame, *columns: str) -> DataFrame:
    """Valid messages with pair, received_at, id and the requested fields; repeated rows stay repeated.

    Enough wherever a repeated message changes nothing, as for the latest
    message of an id or distinct counts, and it saves a shuffle of the fields.
    """
    keep = list(dict.fromkeys([*PAIR, "received_at", "id", *columns]))
    return decode_messages(feed).where(F.col("reject_reason").isNull()).select(*keep)


def valid_messages(feed: DataFrame, *columns: str) -> DataFrame:
    """Distinct valid messages: pair, received_at, id and the requested fields."""
    return distinct_messages(valid_rows(feed, *columns))


def parsed_articles(feed: DataFrame) -> DataFrame:
    """Typed article rows, one per distinct valid message."""
    return valid_messages(feed, *ARTICLE_FIELDS[1:])


def rejected_messages(feed: DataFrame) -> DataFrame:
    """Distinct messages that cannot become article rows, with the reason and raw text."""
    decoded = decode_messages(feed).where(F.col("reject_reason").isNotNull())
    return distinct_messages(decoded.select(
        *PAIR, "received_at", F.col("reject_reason").alias("reason"),
        J.value_text(F.col("msg_value")).alias("raw_value")))


def object_messages(feed: DataFrame, *columns: str) -> DataFrame:
    """Distinct messages whose value is one JSON object, valid id or not."""
    parsable = ~F.coalesce(F.col("reject_reason").isin("null_value", "bad_json", "not_object"),
                           F.lit(False))
    decoded = decode_messages(feed).where(parsable)
    return distinct_messages(decoded.select(*PAIR, "received_at", *columns))


def article_text_fields(feed: DataFrame) -> DataFrame:
    """Distinct JSON-object messages with the ten fields as text, as an archive stores them.

    Strings exactly, numbers and booleans as their JSON text, missing or null
    as NULL.
    """
    parsed = with_document(feed.select(*PAIR, "received_at", "msg_value"))
    doc = F.col("_doc")
    objects = parsed.where(F.coalesce(J.json_type(doc).startswith("OBJECT<"), F.lit(False)))
    return distinct_messages(objects.select(
        *PAIR, "received_at", *[J.text_member(doc, f).alias(f) for f in ARTICLE_FIELDS]))


_ORDER = ["msg_offset", "received_at", "topic_partition"]


def latest_per_id(messages: DataFrame, columns: list[str], with_sends: bool = False) -> DataFrame:
    """Per id, the fields of its latest message, greatest in (offset, arrival, partition).

    ``max_by`` is aggregated within each task before the shuffle, so an id
    resent many times costs one row per task.
    """
    order = F.struct(*[F.col(c) for c in _ORDER])
    payload = F.struct(*[F.col(c) for c in columns])
    aggs = [F.max_by(payload, order).alias("_latest")]
    if with_sends:
        aggs.append(F.count(F.lit(1)).alias("sends"))
    out = messages.groupBy("id").agg(*aggs)
    cols = ["id"] + [F.col(f"_latest.{c}").alias(c) for c in columns]
    if with_sends:
        cols.append("sends")
    return out.select(*cols)


def first_per_id(messages: DataFrame, columns: list[str]) -> DataFrame:
    """Per id, the fields of its first message, least in (offset, arrival, partition)."""
    order = F.struct(*[F.col(c) for c in _ORDER])
    payload = F.struct(*[F.col(c) for c in columns])
    out = messages.groupBy("id").agg(F.min_by(payload, order).alias("_first"))
    return out.select("id", *[F.col(f"_first.{c}").alias(c) for c in columns])


def withdrawn_articles(feed: DataFrame) -> DataFrame:
    """Ids whose newest message is a withdrawal: a message without value, whose key names the article.

    An article that is sent again after its withdrawal is not withdrawn.
    """
    key = F.try_validate_utf8(F.col("msg_key").cast("string"))
    gone = feed.where("msg_value is null").select(
        F.when(key.rlike(J.ID_TEXT_PATTERN), key.try_cast("bigint")).alias("id"), *_ORDER, F.lit(True).alias("withdrawn"))
    sent = valid_rows(feed).select("id", *_ORDER, F.lit(False))
    return latest_per_id(gone.where("id is not null").union(sent), ["withdrawn"]).where("withdrawn").select("id")
