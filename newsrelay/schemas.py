"""Schemas of the article record, the message feed and the serving tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten article fields, in the order the publisher writes them.
ARTICLE_FIELDS = ["id", "author", "content", "picture_count", "processed", "source",
                  "title", "topic", "url", "crawled_at"]

# Typed article record as the stream parser declares it (wire form of id is text).
ARTICLE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("picture_count", T.IntegerType()),
    T.StructField("processed", T.IntegerType()),
    T.StructField("source", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("crawled_at", T.TimestampType()),
])

# Article fields as text, the shape of an archived landing file.
ARTICLE_TEXT_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in ARTICLE_FIELDS])

# One record of the message topic, as a reader delivers it.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("msg_value", T.BinaryType()),
])

# A valid message with typed fields (id as a 64-bit integer).
PARSED_MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("id", T.LongType()),
    T.StructField("author", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("picture_count", T.IntegerType()),
    T.StructField("processed", T.IntegerType()),
    T.StructField("source", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("crawled_at", T.TimestampType()),
])

# Serving table `article`: key id, metadata written by the stream, topic by the model.
ARTICLE_TABLE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("author", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("topic", T.IntegerType()),
])
ARTICLE_METADATA = ["author", "title", "url", "source"]

# Serving table `source_count`: one row per source, its newest window.
SOURCE_COUNT_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("count", T.LongType()),
])

# Serving table `total_word_count`.
TOTAL_WORD_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("count", T.LongType()),
])

# The externally computed `id,topic` label file.
TOPIC_LABEL_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("topic", T.IntegerType()),
])

# Ledger of landing files that compaction runs marked as done.
LEDGER_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("batch_id", T.LongType(), False),
    T.StructField("marked_at", T.TimestampType(), False),
])
