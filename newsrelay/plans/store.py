"""Jobs on the article serving table and the topic label file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrelay.operators import messages as M
from newsrelay.operators import store as S
from newsrelay.operators.documents import latest_articles
from newsrelay.operators.labels import label_lines
from newsrelay.plans.duckdb_base import DECODED_MESSAGES_SQL
from newsrelay.schemas import ARTICLE_METADATA, ARTICLE_TABLE_SCHEMA, TOPIC_LABEL_SCHEMA
from newsrelay.session import fresh_dir, staged, use_utc
from newsrelay.sinks import versioned
from newsrelay.sources.tables import read_feed, read_table, table_path

ARTICLE_COLUMNS = ["id", "author", "title", "url", "source", "topic"]
LABEL_LINE_SCHEMA = "line_no BIGINT, id BIGINT, topic INT"


def read_article_store(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "article_store").select(*ARTICLE_COLUMNS)


def read_label_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The label file's lines with the declared (line_no, id, topic) schema."""
    return spark.read.schema(LABEL_LINE_SCHEMA).parquet(table_path(folder, "topic_labels"))


def publish_article_table(spark: SparkSession, state: DataFrame, table: str | None = None) -> DataFrame:
    """Write ``state`` as the article table's next complete version and read it back."""
    table = table or fresh_dir(spark, "article")
    versioned.publish(state.select(*ARTICLE_COLUMNS), table)
    return versioned.read_current(spark, table, ARTICLE_TABLE_SCHEMA)


def labelled_article_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ids whose topic is greater than -1: the rows an LDA refresh clears."""
    return S.labelled_ids(read_article_store(spark, folder))


def delete_labelled_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article table without every row that carries an LDA topic, published as a version."""
    use_utc(spark)
    state = S.delete_where(read_article_store(spark, folder), S.is_labelled(F.col("topic")))
    return publish_article_table(spark, state)


def import_topic_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the label file's latest topic per id into the article table.

    Lines with a NULL id or topic are skipped and written to a rejects folder
    beside the table. Applying the same file twice gives the same table.
    """
    use_utc(spark)
    lines = read_label_lines(spark, folder)
    table = fresh_dir(spark, "article")
    S.skipped_label_lines(lines).write.parquet(f"{table}-skipped-label-lines")
    state = S.upsert_columns(read_article_store(spark, folder), S.latest_labels(lines))
    return publish_article_table(spark, state, table)


def import_label_files(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the topics of raw label files into the article table, later files and lines first.

    Unusable lines are written to a folder beside the table, with their file
    and line number. Importing the same files again changes nothing.
    """
    use_utc(spark)
    lines = staged(label_lines(read_table(spark, folder, "label_files")), "label-lines")
    table = fresh_dir(spark, "article")
    S.skipped_label_lines(lines).write.parquet(f"{table}-skipped-label-lines")
    ordered = lines.select(F.struct("file_no", "line_no").alias("line_no"), "id", "topic")
    state = S.upsert_columns(read_article_store(spark, folder), S.latest_labels(ordered))
    return publish_article_table(spark, state, table)


def remove_withdrawn_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article table without articles that their publisher withdrew.

    The archived files that hold a valid message of such an article are
    listed in a folder beside the table, to be deleted by whoever owns them.
    """
    use_utc(spark)
    feed = read_feed(spark, folder)
    withdrawn = staged(M.withdrawn_articles(feed), "withdrawn-articles")
    table = fresh_dir(spark, "article")
    archived = read_table(spark, folder, "landing_files").select("file_name", *M.PAIR)
    sent = M.valid_messages(feed).join(withdrawn, "id")
    archived.join(sent.select(*M.PAIR, "id"), M.PAIR).select("file_name", "id").write.parquet(f"{table}-withdrawn-files")
    return publish_article_table(spark, read_article_store(spark, folder).join(withdrawn, "id", "left_anti"), table)


def refresh_topics_keep_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Clear every stored topic, then store the label file's assignments; metadata kept."""
    use_utc(spark)
    state = S.refresh_topics(read_article_store(spark, folder),
                             S.latest_labels(read_label_lines(spark, folder)), keep_metadata=True)
    return publish_article_table(spark, state)


def refresh_topics_deleting_labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Delete labelled rows whole, then store id and topic of each assignment."""
    use_utc(spark)
    state = S.refresh_topics(read_article_store(spark, folder),
                             S.latest_labels(read_label_lines(spark, folder)), keep_metadata=False)
    return publish_article_table(spark, state)


def label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Ids labelled with two or more distinct topics, and the topic that wins."""
    lines = S.usable_label_lines(read_label_lines(spark, folder))
    out = lines.groupBy("id").agg(F.count(F.lit(1)).alias("lines"),
                                  F.count_distinct("topic").alias("topics"),
                                  F.max_by("topic", "line_no").alias("final_topic"))
    return out.where(F.col("topics") >= 2)


def unknown_label_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Label ids matching no stored article and no valid feed message."""
    use_utc(spark)
    lines = read_label_lines(spark, folder).where(F.col("id").isNotNull())
    per_id = lines.groupBy("id").agg(F.count(F.lit(1)).alias("lines"))
    stored = read_article_store(spark, folder).select("id")
    fed = M.valid_rows(read_feed(spark, folder)).select("id")
    return per_id.join(stored, "id", "left_anti").join(fed, "id", "left_anti")


def stale_store_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored articles whose metadata differs from their latest feed message."""
    use_utc(spark)
    latest = latest_articles(read_feed(spark, folder), ARTICLE_METADATA)
    return S.stale_columns(read_article_store(spark, folder), latest)


def articles_with_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Latest streamed metadata joined with the labelled topics; either side may be missing."""
    use_utc(spark)
    latest = latest_articles(read_feed(spark, folder), ARTICLE_METADATA)
    labels = S.latest_labels(read_label_lines(spark, folder))
    return latest.join(labels, "id", "full_outer").select(*ARTICLE_COLUMNS)


def topic_source_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Stored articles per (source, topic)."""
    return (read_article_store(spark, folder).groupBy("source", "topic")
            .agg(F.count(F.lit(1)).alias("articles")))


_LATEST_LABELS_CTE = """
WITH labels AS (
  SELECT id, arg_max(topic, line_no) AS topic FROM topic_labels
  WHERE id IS NOT NULL AND topic IS NOT NULL GROUP BY id)
"""

LABELLED_ARTICLE_IDS_SQL = "SELECT id FROM article_store WHERE topic > -1"

DELETE_LABELLED_ARTICLES_SQL = """
SELECT id, author, title, url, source, topic FROM article_store
WHERE NOT coalesce(topic > -1, false)"""

IMPORT_TOPIC_LABELS_SQL = _LATEST_LABELS_CTE + """
SELECT coalesce(l.id, a.id) AS id, a.author, a.title, a.url, a.source,
       CASE WHEN l.id IS NOT NULL THEN l.topic ELSE a.topic END AS topic
FROM article_store a FULL OUTER JOIN labels l ON a.id = l.id"""

REFRESH_TOPICS_KEEP_METADATA_SQL = _LATEST_LABELS_CTE + """
SELECT coalesce(l.id, a.id) AS id, a.author, a.title, a.url, a.source, l.topic AS topic
FROM article_store a FULL OUTER JOIN labels l ON a.id = l.id"""

REFRESH_TOPICS_DELETING_LABELLED_SQL = _LATEST_LABELS_CTE + """
, kept AS (SELECT * FROM article_store WHERE NOT coalesce(topic > -1, false))
SELECT coalesce(l.id, a.id) AS id, a.author, a.title, a.url, a.source,
       CASE WHEN l.id IS NOT NULL THEN l.topic ELSE a.topic END AS topic
FROM kept a FULL OUTER JOIN labels l ON a.id = l.id"""

LABEL_CONFLICTS_SQL = """
SELECT id, count(*) AS lines, count(DISTINCT topic) AS topics,
       arg_max(topic, line_no) AS final_topic
FROM topic_labels WHERE id IS NOT NULL AND topic IS NOT NULL
GROUP BY id HAVING count(DISTINCT topic) >= 2"""

TOPIC_SOURCE_MATRIX_SQL = """
SELECT source, topic, count(*) AS articles FROM article_store GROUP BY ALL"""


UNKNOWN_LABEL_IDS_SQL = DECODED_MESSAGES_SQL + """
SELECT id, count(*) AS lines FROM topic_labels
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM article_store)
  AND id NOT IN (SELECT id FROM valid)
GROUP BY id"""

_LATEST_META = DECODED_MESSAGES_SQL + """
, latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY msg_offset DESC,
                 received_at DESC, topic_partition DESC) AS rn FROM valid) WHERE rn = 1)
"""

STALE_STORE_ROWS_SQL = _LATEST_META + """
SELECT s.id, list_filter([
    CASE WHEN s.author IS DISTINCT FROM n.author THEN 'author' END,
    CASE WHEN s.title IS DISTINCT FROM n.title THEN 'title' END,
    CASE WHEN s.url IS DISTINCT FROM n.url THEN 'url' END,
    CASE WHEN s.source IS DISTINCT FROM n.source THEN 'source' END], lambda x: x IS NOT NULL)
  AS changed
FROM article_store s JOIN latest n ON s.id = n.id
WHERE s.author IS DISTINCT FROM n.author OR s.title IS DISTINCT FROM n.title
   OR s.url IS DISTINCT FROM n.url OR s.source IS DISTINCT FROM n.source"""

ARTICLES_WITH_TOPICS_SQL = _LATEST_META + """
, labels AS (
  SELECT id, arg_max(topic, line_no) AS topic FROM topic_labels
  WHERE id IS NOT NULL AND topic IS NOT NULL GROUP BY id)
SELECT coalesce(n.id, l.id) AS id, n.author, n.title, n.url, n.source, l.topic
FROM latest n FULL OUTER JOIN labels l ON n.id = l.id"""


IMPORT_LABEL_FILES_SQL = r"""
WITH files AS (
  SELECT file_no, regexp_split_to_array(replace(decode(content), '"', ''), '\r?\n') AS lines FROM label_files),
rows AS (
  SELECT file_no, string_split(lines[1], ',') AS header, unnest(range(2, len(lines) + 1)) AS line_no, lines FROM files),
fields AS (
  SELECT file_no, line_no, string_split(lines[line_no], ',')[list_position(header, 'id')] AS id,
         string_split(lines[line_no], ',')[list_position(header, 'topic')] AS topic FROM rows),
usable AS (
  SELECT file_no, line_no, TRY_CAST(id AS BIGINT) AS id, TRY_CAST(topic AS INTEGER) AS topic FROM fields
  WHERE regexp_full_match(id, '-?[0-9]+') AND regexp_full_match(topic, '-?[0-9]+')),
labels AS (
  SELECT id, arg_max(topic, (file_no, line_no)) AS topic FROM usable
  WHERE id IS NOT NULL AND topic IS NOT NULL GROUP BY id)
SELECT coalesce(l.id, a.id) AS id, a.author, a.title, a.url, a.source,
       CASE WHEN l.id IS NOT NULL THEN l.topic ELSE a.topic END AS topic
FROM article_store a FULL OUTER JOIN labels l ON a.id = l.id"""

REMOVE_WITHDRAWN_ARTICLES_SQL = DECODED_MESSAGES_SQL + """
, gone AS (
  SELECT TRY_CAST(decode(msg_key) AS BIGINT) AS id, msg_offset, timezone('UTC', received_at) AS received_at,
         topic_partition, true AS withdrawn FROM feed_messages
  WHERE msg_value IS NULL AND regexp_full_match(decode(msg_key), '-?[0-9]+')),
newest AS (
  SELECT id, arg_max(withdrawn, (msg_offset, received_at, topic_partition)) AS withdrawn FROM (
    SELECT * FROM gone UNION ALL SELECT id, msg_offset, received_at, topic_partition, false FROM valid)
  WHERE id IS NOT NULL GROUP BY id)
SELECT id, author, title, url, source, topic FROM article_store
WHERE id NOT IN (SELECT id FROM newest WHERE withdrawn)"""
