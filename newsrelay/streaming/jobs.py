"""Streaming jobs: source counts, served snapshots, metadata upserts, word tables, archiving.

All jobs read the common message columns (see ``sources.topic``) and share
the batch jobs' native transforms. Each query has its own checkpoint folder,
so a stopped job resumes where it left off, and writes each micro-batch
idempotently (a re-delivered batch id leaves the outputs as they were):

* stateful counts (windows, words, first sends) run as update-mode
  aggregations whose changed rows go to an append-only change log, one
  folder per batch id (``sinks.changelog``);
* served tables that readers poll (the source snapshot) are published as
  complete versions (``sinks.versioned``);
* metadata upserts append each batch's newest row per article id to a log
  that ``article_table`` folds over the stored table on read.

No watermark is set by default: every message counts however late it is,
at the price of state that grows with the number of windows and ids. New
queries keep it in RocksDB, outside the executors' heap, unless the session
names another state store. ``start_closed_windows`` counts in bounded state
and keeps late messages apart; a ``watermark`` bounds the other jobs' state,
but drops messages that come later.
Repeated deliveries of one (partition, offset) pair are de-duplicated with
state keyed by the pair.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from newsrelay.functions import json_fields as J
from newsrelay.functions.text import article_text, tokens
from newsrelay.functions.time import WINDOW, archive_name, window_end, window_start
from newsrelay.operators import counts as C
from newsrelay.operators.dashboard import payload
from newsrelay.operators.history import versions
from newsrelay.operators import messages as M
from newsrelay.operators import store as S
from newsrelay.operators import words as W
from newsrelay.operators.topics import SavedModel
from newsrelay.schemas import (ARTICLE_FIELDS, ARTICLE_METADATA, ARTICLE_TABLE_SCHEMA,
                               SOURCE_COUNT_SCHEMA, TOTAL_WORD_SCHEMA)
from newsrelay.sinks import changelog, paths, versioned
from newsrelay.sinks.csv import ARCHIVE_SEPARATOR, dialect, escape_text, spread_files

TRIGGER = "50 seconds"
# The order of an article's messages: the greatest is the newest.
SEQ = ["msg_offset", "received_at", "topic_partition"]
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class ServingTables:
    """Where the streaming jobs keep their outputs, under one shared root folder.

    Tables that have been restarted only take messages received from ``since`` on.
    """

    root: str
    since: dt.datetime | None = None

    def arrivals(self, messages: DataFrame) -> DataFrame:
        """The messages that these tables take."""
        return messages if self.since is None else messages.where(
            F.col("received_at") >= F.lit(self.since).cast("timestamp"))

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def window_count_log(self) -> str:
        return self.path("source_window_count_log")

    @property
    def source_count(self) -> str:
        return self.path("source_count")

    @property
    def article(self) -> str:
        return self.path("article")

    @property
    def article_updates(self) -> str:
        return self.path("article_update_log")

    @property
    def rejects(self) -> str:
        return self.path("rejects")

    @property
    def archive_rejects(self) -> str:
        return self.path("archive_rejects")

    @property
    def total_word_log(self) -> str:
        return self.path("total_word_count_log")

    @property
    def trending_word_log(self) -> str:
        return self.path("trending_word_count_log")

    @property
    def first_send_log(self) -> str:
        return self.path("first_send_log")

    @property
    def topic_log(self) -> str:
        return self.path("topic_assignment_log")

    @property
    def history_log(self) -> str:
        return self.path("article_history_log")

    @property
    def closed_windows(self) -> str:
        return self.path("closed_window_log")

    @property
    def late_messages(self) -> str:
        return self.path("late_message_log")

    @property
    def open_windows(self) -> str:
        return self.path("_open_windows")

    @property
    def window_progress(self) -> str:
        return self.path("_window_progress")

    def checkpoint(self, query: str) -> str:
        return self.path(f"_checkpoints/{query}")


# Placeholder rows the serving tables start with when seeded (a sample article and counts).
SEED_ARTICLE = (1, "authorr", "titlee", "https://www.google.com/", "google", 0)
SEED_SOURCE = "google"
SEED_WORD = "hello"


GENERATION_SCHEMA = T.StructType([T.StructField("generation", T.IntegerType()), T.StructField("since", T.TimestampType())])


def current_tables(spark: SparkSession, root: str) -> ServingTables:
    """The serving tables in use under ``root``: those of the last restart."""
    generations = versioned.read_current(spark, f"{root.rstrip('/')}/generations", GENERATION_SCHEMA)
    last = generations.orderBy(F.col("generation").desc()).first()
    if last is None:
        return ServingTables(f"{root.rstrip('/')}/generation-0")
    return ServingTables(f"{root.rstrip('/')}/generation-{last['generation']}", last["since"].astimezone(dt.timezone.utc))


def restart_tables(spark: SparkSession, root: str, since: dt.datetime, seed: bool = False) -> ServingTables:
    """Empty all serving tables under ``root``, optionally with one placeholder row each.

    The tables, logs and checkpoints move on to a new generation of folders,
    so nothing written before can show again, however often jobs stop and
    resume. The new tables take messages received from ``since`` on; on a
    broker, let the jobs start reading there. Jobs that still run keep
    filling the old generation, so stop them first and start them again with
    the tables returned. Readers switch over once the new tables are ready.
    """
    generations = f"{root.rstrip('/')}/generations"
    known = versioned.read_current(spark, generations, GENERATION_SCHEMA)
    number = (known.agg(F.max("generation")).first()[0] or 0) + 1
    tables = ServingTables(f"{root.rstrip('/')}/generation-{number}", since)
    if seed:
        seed_article_table(spark.createDataFrame([SEED_ARTICLE], ARTICLE_TABLE_SCHEMA), tables)
        versioned.publish(spark.createDataFrame([(SEED_SOURCE, since, 1)], SOURCE_COUNT_SCHEMA), tables.source_count)
        before = [(tables.total_word_log, [(SEED_WORD, 1)], TOTAL_WORD_LOG_SCHEMA),
                  (tables.trending_word_log, [(since, SEED_WORD, 1)], TRENDING_WORD_LOG_SCHEMA)]
        for log, rows, columns in before:  # any real batch is newer
            changelog.append_batch(spark.createDataFrame(rows, columns), log, changelog.SEED_BATCH)
    versioned.publish(known.union(spark.createDataFrame([(number, since)], GENERATION_SCHEMA)), generations)
    return tables


def _start(df: DataFrame, name: str, tables: ServingTables, sink, mode: str = "update",
           trigger: str | None = TRIGGER, available_now: bool = False,
           state_partitions: int | None = None, logs: tuple[str, ...] = ()) -> StreamingQuery:
    """Start a foreachBatch query with its own checkpoint.

    Batch ids restart with a new checkpoint, so change logs written under
    an earlier checkpoint (``logs``) are never reused: a query without a
    checkpoint refuses to start over logs that already hold batches.

    ``state_partitions`` sets the number of shuffle and state-store
    partitions of a new query (the session's ``spark.sql.shuffle.partitions``
    otherwise); a restarted query keeps the number its checkpoint recorded.
    Size it by the expected state, not by the cluster: every stateful
    operator runs that many tasks in every micro-batch.
    """
    spark = df.sparkSession
    if not paths.exists(spark, tables.checkpoint(name)):
        used = [log for log in logs if changelog.newest_batch(spark, log) not in (None, changelog.SEED_BATCH)]
        if used:
            raise ValueError(f"{used} hold batches of an earlier checkpoint; use new tables")
    writer = (df.writeStream.queryName(name).outputMode(mode).foreachBatch(sink)
              .option("checkpointLocation", tables.checkpoint(name)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    settings = {STATE_STORE: spark.conf.get(STATE_STORE, None) or ROCKSDB}
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _valid(parsed: DataFrame, tables: ServingTables, watermark: str | None, *columns: str,
           dedupe: bool = True) -> DataFrame:
    """Distinct valid messages; the de-duplication state holds valid pairs only.

    A broker never delivers one (partition, offset) twice to a checkpointed
    query, so on Kafka ``dedupe=False`` drops this state; replays of exported
    feeds, which repeat stretches, need it.
    """
    rows = tables.arrivals(parsed).where(F.col("reject_reason").isNull()).select(
        *M.PAIR, "received_at", "id", *columns)
    if not dedupe:
        return rows
    if watermark:
        return rows.withWatermark("received_at", watermark).dropDuplicatesWithinWatermark(M.PAIR)
    return rows.dropDuplicates(M.PAIR)


# ---------------------------------------------------------------- source counts

WINDOW_COUNT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("count", T.LongType()),
])


def merge_snapshot(current: DataFrame, changed: DataFrame, key: str) -> DataFrame:
    """Per key, the newest window among the served rows and a batch's changed totals.

    For the same window the batch's running total replaces the served one.
    """
    rows = (current.select(key, "window_start", "count", F.lit(0).alias("_fresh"))
            .unionByName(changed.select(key, "window_start", "count", F.lit(1).alias("_fresh"))))
    out = rows.groupBy(key).agg(F.max_by(F.struct("window_start", "count"),
                                         F.struct("window_start", "_fresh")).alias("_w"))
    return out.select(key, F.col("_w.window_start").alias("window_start"),
                      F.col("_w.count").alias("count"))


def start_source_counts(parsed: DataFrame, tables: ServingTables, watermark: str | None = None,
                        trigger: str | None = TRIGGER, available_now: bool = False,
                        state_partitions: int | None = None, dedupe: bool = True) -> StreamingQuery:
    """Count valid messages per source and 50-second window; keep the served snapshot current.

    Each micro-batch logs the running totals that changed and, unless it is
    empty, publishes the source_count snapshot (newest window per source) as
    a new complete version. Merging a re-delivered batch again yields the same
    snapshot, so a replay only adds an identical version.
    """
    valid = _valid(parsed, tables, watermark, "source", dedupe=dedupe)
    counts = (valid.groupBy(F.window("received_at", WINDOW), "source")
              .agg(F.count(F.lit(1)).alias("count"))
              .select(F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "source", "count"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        if batch.isEmpty():
            batch.unpersist()
            return
        changelog.append_batch(batch, tables.window_count_log, batch_id, ["window_start", "source"])
        current = versioned.read_current(batch.sparkSession, tables.source_count,
                                         SOURCE_COUNT_SCHEMA)
        snapshot = merge_snapshot(current, batch, "source")
        versioned.publish(snapshot, tables.source_count)
        batch.unpersist()

    return _start(counts, "source_counts", tables, sink, trigger=trigger,
                  available_now=available_now, state_partitions=state_partitions,
                  logs=(tables.window_count_log,))


def window_counts_table(spark: SparkSession, tables: ServingTables) -> DataFrame:
    """All (window_start, source) totals the source-count stream has produced so far."""
    return changelog.resolve_latest(spark, tables.window_count_log, WINDOW_COUNT_SCHEMA,
                                    ["window_start", "source"]).select(
        "window_start", "window_end", "source", "count")


def source_count_table(spark: SparkSession, tables: ServingTables) -> DataFrame:
    """The served source_count table: newest window and its count per source."""
    return versioned.read_current(spark, tables.source_count, SOURCE_COUNT_SCHEMA)


# ---------------------------------------------------------------- article metadata

UPDATE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    *[T.StructField(c, T.StringType()) for c in ARTICLE_METADATA],
    T.StructField("msg_offset", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("topic_partition", T.IntegerType()),
])
REJECT_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
    T.StructField("raw_value", T.StringType()),
])


def start_metadata_upsert(parsed: DataFrame, tables: ServingTables,
                          trigger: str | None = TRIGGER, available_now: bool = False,
                          state_partitions: int | None = None) -> StreamingQuery:
    """Upsert author, title, url and source of every valid message; send rejects apart.

    Empty micro-batches write nothing. A batch logs its newest message per
    id, with that message's (offset, arrival, partition) order, so applying
    a batch twice, or an older copy after a newer one, changes nothing.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        if batch.isEmpty():
            batch.unpersist()
            return
        rejects = M.distinct_messages(batch.where(F.col("reject_reason").isNotNull()).select(
            *M.PAIR, "received_at", F.col("reject_reason").alias("reason"),
            J.value_text(F.col("msg_value")).alias("raw_value")))
        changelog.append_batch(rejects, tables.rejects, batch_id)
        valid = M.distinct_messages(batch.where(F.col("reject_reason").isNull()))
        latest = M.latest_per_id(valid, [*ARTICLE_METADATA, "msg_offset", "received_at",
                                         "topic_partition"])
        changelog.append_batch(latest.select(*UPDATE_SCHEMA.fieldNames()), tables.article_updates, batch_id, ["id"], SEQ)
        batch.unpersist()

    return _start(tables.arrivals(parsed), "article_metadata", tables, sink, mode="append", trigger=trigger,
                  available_now=available_now, state_partitions=state_partitions,
                  logs=(tables.article_updates, tables.rejects))


# The article table as stored by the stream: the served columns, the order
# (offset, arrival, partition) of the message that last set each row's
# metadata, and the last logged batch folded into this version.
ARTICLE_STATE_SCHEMA = T.StructType([
    *ARTICLE_TABLE_SCHEMA.fields,
    T.StructField("_seq", T.StructType([f for f in UPDATE_SCHEMA.fields if f.name in SEQ])),
    T.StructField("folded_through", T.LongType()),
])


def seed_article_table(article: DataFrame, tables: ServingTables) -> None:
    """Store the article table's starting state as its first complete version."""
    state = article.select(*ARTICLE_TABLE_SCHEMA.fieldNames(),
                           F.lit(None).cast(ARTICLE_STATE_SCHEMA["_seq"].dataType).alias("_seq"),
                           F.lit(None).cast("long").alias("folded_through"))
    versioned.publish(state, tables.article)


def _article_state(spark: SparkSession, tables: ServingTables) -> tuple[DataFrame, int | None]:
    """The stored version merged with the logged upserts it has not folded in yet."""
    base = versioned.read_current(spark, tables.article, ARTICLE_STATE_SCHEMA)
    folded = base.agg(F.max("folded_through")).first()[0]
    # Taken before the files are listed: a batch that ends in between is applied now and once more next time.
    last_batch = changelog.newest_batch(spark, tables.article_updates)
    log = changelog.read_log(spark, tables.article_updates, UPDATE_SCHEMA, after=folded)
    newest = M.latest_per_id(log, [*ARTICLE_METADATA, *SEQ]).select(
        "id", *ARTICLE_METADATA, F.struct(*SEQ).alias("_seq"))
    old, new = base.alias("old"), newest.alias("new")
    joined = old.join(new, F.col("old.id") == F.col("new.id"), "full_outer")
    applies = F.col("new.id").isNotNull() & (F.col("old._seq").isNull()
                                             | (F.col("new._seq") > F.col("old._seq")))
    cols = [F.coalesce(F.col("new.id"), F.col("old.id")).alias("id")]
    for name in ARTICLE_TABLE_SCHEMA.fieldNames()[1:]:
        if name in ARTICLE_METADATA:
            cols.append(F.when(applies, F.col(f"new.{name}")).otherwise(F.col(f"old.{name}"))
                        .alias(name))
        else:
            cols.append(F.col(f"old.{name}").alias(name))
    cols.append(F.when(applies, F.col("new._seq")).otherwise(F.col("old._seq")).alias("_seq"))
    through = last_batch if last_batch is not None else folded
    cols.append(F.lit(through).cast("long").alias("folded_through"))
    return joined.select(*cols), through


def article_table(spark: SparkSession, tables: ServingTables) -> DataFrame:
    """The article table: its stored version with the logged metadata upserts applied.

    Per id the newest message wins by (offset, arrival, partition), whichever
    batch delivered it; its metadata overwrites the stored values, NULLs
    included; the topic is never touched; new ids get topic NULL. Only log
    batches newer than the stored version are read.
    """
    state, _ = _article_state(spark, tables)
    return state.select(*ARTICLE_TABLE_SCHEMA.fieldNames())


def compact_article_table(spark: SparkSession, tables: ServingTables) -> str:
    """Fold the logged upserts into a new complete version of the article table.

    Later reads skip the folded log batches, so the log never has to be
    re-read from its start.
    """
    state, _ = _article_state(spark, tables)
    return versioned.publish(state, tables.article)


def rejects_table(spark: SparkSession, tables: ServingTables, archiver: bool = False) -> DataFrame:
    """Rejected messages of the metadata stream (or of the archiver), one row per pair."""
    log = tables.archive_rejects if archiver else tables.rejects
    return changelog.read_log(spark, log, REJECT_SCHEMA).drop("batch_id").dropDuplicates(M.PAIR)


def start_pipeline(messages: DataFrame, tables: ServingTables, watermark: str | None = None,
                   trigger: str | None = TRIGGER, available_now: bool = False,
                   state_partitions: int | None = None) -> list[StreamingQuery]:
    """The live job: one parsed stream feeding the source counts and the metadata upsert."""
    parsed = M.decode_messages(messages)
    return [start_source_counts(parsed, tables, watermark, trigger, available_now,
                                state_partitions),
            start_metadata_upsert(parsed, tables, trigger, available_now, state_partitions)]


# ---------------------------------------------------------------- word tables

TOTAL_WORD_LOG_SCHEMA = TOTAL_WORD_SCHEMA
TRENDING_WORD_LOG_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType()),
                                         T.StructField("word", T.StringType()),
                                         T.StructField("count", T.LongType())])


def _log_sink(log: str, *keys: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        if not batch.isEmpty():
            changelog.append_batch(batch, log, batch_id, keys)
        batch.unpersist()
    return sink


def start_total_words(parsed: DataFrame, tables: ServingTables, watermark: str | None = None,
                      trigger: str | None = TRIGGER, available_now: bool = False,
                      state_partitions: int | None = None, dedupe: bool = True) -> StreamingQuery:
    """Keep the total word table current."""
    words = W.message_words(_valid(parsed, tables, watermark, "title", "content", dedupe=dedupe), "received_at")
    totals = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return _start(totals, "total_word_counts", tables, _log_sink(tables.total_word_log, "word"), trigger=trigger,
                  available_now=available_now, state_partitions=state_partitions, logs=(tables.total_word_log,))


def start_trending_words(parsed: DataFrame, tables: ServingTables, watermark: str | None = None,
                         trigger: str | None = TRIGGER, available_now: bool = False,
                         state_partitions: int | None = None, dedupe: bool = True) -> StreamingQuery:
    """Keep the trending (50-second window) word table current."""
    words = W.message_words(_valid(parsed, tables, watermark, "title", "content", dedupe=dedupe), "received_at")
    trending = (words.groupBy(F.window("received_at", WINDOW), "word").agg(F.count(F.lit(1)).alias("count"))
                .select(F.col("window.start").alias("window_start"), "word", "count"))
    return _start(trending, "trending_word_counts", tables, _log_sink(tables.trending_word_log, "window_start", "word"), trigger=trigger,
                  available_now=available_now, state_partitions=state_partitions, logs=(tables.trending_word_log,))


def total_word_table(spark: SparkSession, tables: ServingTables) -> DataFrame:
    return changelog.resolve_latest(spark, tables.total_word_log, TOTAL_WORD_LOG_SCHEMA, ["word"])


def trending_word_table(spark: SparkSession, tables: ServingTables) -> DataFrame:
    return changelog.resolve_latest(spark, tables.trending_word_log, TRENDING_WORD_LOG_SCHEMA,
                                    ["window_start", "word"])


def trending_word_snapshot(spark: SparkSession, tables: ServingTables) -> DataFrame:
    """The served trending-word table: per word, its newest window and the count there."""
    return C.newest_window(trending_word_table(spark, tables), "word")


# ---------------------------------------------------------------- first sends

FIRST_SEND_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("title", T.StringType()),
])


def start_first_sends(parsed: DataFrame, tables: ServingTables, trigger: str | None = TRIGGER,
                      available_now: bool = False,
                      state_partitions: int | None = None) -> StreamingQuery:
    """Keep only the first message of each article id, least in (offset, arrival, partition).

    The least message is kept as aggregation state per id, so a resend that
    arrives first in time but later in offset order is still replaced.
    """
    valid = _valid(parsed, tables, None, "title")
    order = F.struct("msg_offset", "received_at", "topic_partition")
    firsts = valid.groupBy("id").agg(F.min_by(
        F.struct("topic_partition", "msg_offset", "received_at", "title"), order).alias("_f"))
    rows = firsts.select("id", "_f.topic_partition", "_f.msg_offset", "_f.received_at", "_f.title")
    return _start(rows, "first_sends", tables, _log_sink(tables.first_send_log, "id"), trigger=trigger,
                  available_now=available_now, state_partitions=state_partitions,
                  logs=(tables.first_send_log,))


def first_send_table(spark: SparkSession, tables: ServingTables) -> DataFrame:
    return changelog.resolve_latest(spark, tables.first_send_log, FIRST_SEND_SCHEMA, ["id"])


# ---------------------------------------------------------------- topics from a saved model

TOPIC_LOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("topic", T.IntegerType()),
    *[f for f in UPDATE_SCHEMA.fields if f.name in SEQ],
])


def start_topic_assignment(parsed: DataFrame, tables: ServingTables, model_path: str, trigger: str | None = TRIGGER,
                           available_now: bool = False, state_partitions: int | None = None) -> StreamingQuery:
    """Give arriving articles the dominant topic of a saved topic model, which stays as it is.

    A batch logs the newest message of each id with its order, so a batch
    delivered twice, or an older message after a newer one, changes nothing.
    """
    model = SavedModel(parsed.sparkSession, model_path)

    def sink(batch: DataFrame, batch_id: int) -> None:
        valid = batch.where(F.col("reject_reason").isNull())
        latest = M.latest_per_id(valid, ["title", "content", "category", *SEQ])
        text = article_text(F.col("title"), F.col("content"), F.col("category"))
        found = model.assign(latest.select("id", "title", *SEQ, tokens(text).alias("tokens")))
        changelog.append_batch(found.select(*TOPIC_LOG_SCHEMA.fieldNames()), tables.topic_log, batch_id, ["id"], SEQ)

    messages = tables.arrivals(parsed).withColumnRenamed("topic", "category")
    return _start(messages, "topic_assignment", tables, sink, mode="append", trigger=trigger, available_now=available_now,
                  state_partitions=state_partitions, logs=(tables.topic_log,))


def topic_assignment_table(spark: SparkSession, tables: ServingTables) -> DataFrame:
    """id, title and topic of every article whose newest message has a title."""
    newest = changelog.newest_rows(changelog.read_log(spark, tables.topic_log, TOPIC_LOG_SCHEMA), ["id"], SEQ)
    return newest.where(F.col("title").isNotNull()).select("id", "title", "topic")


# ---------------------------------------------------------------- article history

def start_article_history(parsed: DataFrame, tables: ServingTables, trigger: str | None = TRIGGER,
                          available_now: bool = False, state_partitions: int | None = None) -> StreamingQuery:
    """Keep the metadata of every valid message, from which ``article_history`` tells the versions.

    A message may come after a later one of the same article and then split
    a version in two, so no message is given up. Batches delivered twice
    change nothing.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = M.distinct_messages(batch.select(*UPDATE_SCHEMA.fieldNames()))
        changelog.append_batch(rows, tables.history_log, batch_id, M.PAIR)

    valid = tables.arrivals(parsed).where(F.col("reject_reason").isNull())
    return _start(valid, "article_history", tables, sink, mode="append", trigger=trigger, available_now=available_now,
                  state_partitions=state_partitions, logs=(tables.history_log,))


def article_history(spark: SparkSession, tables: ServingTables, at: dt.datetime | None = None) -> DataFrame:
    """All versions of every article's metadata with their period of validity, or those in force ``at`` a time."""
    found = versions(changelog.read_log(spark, tables.history_log, UPDATE_SCHEMA), ARTICLE_METADATA)
    if at is None:
        return found
    time = F.lit(at).cast("timestamp")
    return found.where((F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time)))


# ---------------------------------------------------------------- windows counted once

OPEN_WINDOW_SCHEMA = T.StructType([f for f in WINDOW_COUNT_SCHEMA.fields if f.name != "window_end"])
PROGRESS_SCHEMA = T.StructType([f for f in UPDATE_SCHEMA.fields if f.name in SEQ])
LATE_SCHEMA = T.StructType([*PROGRESS_SCHEMA.fields, T.StructField("window_start", T.TimestampType()),
                            T.StructField("source", T.StringType())])


def start_closed_windows(parsed: DataFrame, tables: ServingTables, delay: dt.timedelta = dt.timedelta(minutes=10),
                         trigger: str | None = TRIGGER, available_now: bool = False) -> StreamingQuery:
    """Publish each 50-second source count once, when final; keep messages that come too late.

    A window closes once a message has been read that arrived ``delay`` or
    more after its end. Messages for closed windows go to an output of their
    own. What a batch hands to the next is small: the counts of open windows,
    and how far each topic partition has been read. Messages are read in
    offset order, so one at or below that offset is a repeated delivery.
    """
    def closed(start, newest: dt.datetime | None):
        if newest is None:
            return F.lit(False)
        return window_end(start) <= F.lit(newest - delay).cast("timestamp")

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last = changelog.newest_batch(spark, tables.window_progress, before=batch_id)
        progress = changelog.read_batch(spark, tables.window_progress, PROGRESS_SCHEMA, last)
        waiting = changelog.read_batch(spark, tables.open_windows, OPEN_WINDOW_SCHEMA, last)
        seen = progress.select("topic_partition", F.col("msg_offset").alias("read_to"))
        new = (M.distinct_messages(batch).join(F.broadcast(seen), "topic_partition", "left")
               .where("read_to is null or msg_offset > read_to")
               .select(*SEQ, window_start(F.col("received_at")).alias("window_start"), "source").persist())
        reached = progress.unionByName(new.select(*SEQ)).groupBy("topic_partition").agg(
            F.max("msg_offset").alias("msg_offset"), F.max("received_at").alias("received_at")).persist()
        before = progress.agg(F.max("received_at")).first()[0]
        newest = reached.agg(F.max("received_at")).first()[0]
        if newest is not None:
            late = closed(F.col("window_start"), before)
            changelog.append_batch(new.where(late), tables.late_messages, batch_id)
            counts = waiting.unionByName(new.where(~late).groupBy("window_start", "source").agg(
                F.count("*").alias("count"))).groupBy("window_start", "source").agg(F.sum("count").alias("count")).persist()
            final = closed(F.col("window_start"), newest)
            changelog.append_batch(counts.where(final), tables.closed_windows, batch_id)
            changelog.append_batch(counts.where(~final), tables.open_windows, batch_id, merge=False)
            changelog.append_batch(reached.select(*SEQ), tables.window_progress, batch_id, merge=False)
            counts.unpersist()
        reached.unpersist()
        new.unpersist()

    valid = tables.arrivals(parsed).where(F.col("reject_reason").isNull()).select(*SEQ, "source")
    return _start(valid, "closed_windows", tables, sink, mode="append", trigger=trigger, available_now=available_now,
                  logs=(tables.closed_windows, tables.late_messages))


def closed_window_table(spark: SparkSession, tables: ServingTables) -> DataFrame:
    """window_start, source, on_time (the published count), late and total of every closed window."""
    on_time = changelog.read_log(spark, tables.closed_windows, OPEN_WINDOW_SCHEMA).select(
        "window_start", "source", F.col("count").alias("on_time"), F.lit(0).alias("late"))
    late = changelog.read_log(spark, tables.late_messages, LATE_SCHEMA).select("window_start", "source", F.lit(0), F.lit(1))
    both = on_time.union(late).groupBy("window_start", "source").agg(F.sum("on_time").alias("on_time"),
                                                                    F.sum("late").alias("late"))
    return both.withColumn("total", F.col("on_time") + F.col("late"))


# ---------------------------------------------------------------- archiver

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    *[T.StructField(f, T.StringType()) for f in ARTICLE_FIELDS],
])


def start_archiver(messages: DataFrame, landing: str, tables: ServingTables,
                   trigger: str | None = TRIGGER, available_now: bool = False,
                   state_partitions: int | None = None) -> StreamingQuery:
    """Land every message whose value is one JSON object as a headed ``|||`` CSV entry.

    Entries are folders ``file_name=<Y_M_D_h_m_s_micros.csv>`` named by
    arrival time, with one folder ``message=m_<partition>_<offset>`` for each
    message that arrived then. A batch replaces exactly the messages it
    writes, so a re-delivered batch lands nothing twice, and messages of the
    same microsecond never replace each other. Other messages go to rejects.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        count = batch.count()
        if not count:
            batch.unpersist()
            return
        texts = M.article_text_fields(batch).select(
            *ARCHIVE_SCHEMA.fieldNames(), archive_name(F.col("received_at")).alias("file_name"),
            F.concat_ws("_", F.lit("m"), *M.PAIR).alias("message"))
        (spread_files(escape_text(texts, ARTICLE_FIELDS), count, "file_name", "message").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("file_name", "message")
         .options(**dialect(ARCHIVE_SEPARATOR)).csv(landing))
        decoded = M.decode_messages(batch).select(
            *M.PAIR, "received_at", F.col("reject_reason").alias("reason"),
            J.value_text(F.col("msg_value")).alias("raw_value"))
        rejects = M.distinct_messages(decoded).where(
            F.col("reason").isin("null_value", "bad_json", "not_object"))
        changelog.append_batch(rejects, tables.archive_rejects, batch_id)
        batch.unpersist()

    return _start(messages, "archiver", tables, sink, mode="append", trigger=trigger,
                  available_now=available_now, state_partitions=state_partitions,
                  logs=(tables.archive_rejects,))


def dashboard_from_tables(spark: SparkSession, tables: ServingTables, now, n: int = 5) -> DataFrame:
    """The dashboard payload read from the tables the streaming jobs serve."""
    return payload(article_table(spark, tables), source_count_table(spark, tables),
                   trending_word_snapshot(spark, tables), total_word_table(spark, tables), now, n)
