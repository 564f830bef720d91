"""DuckDB statement for distinct, decoded feed messages.

``DECODED_MESSAGES_SQL`` is a WITH-list that later statements extend. It
yields ``decoded``: one row per (topic_partition, msg_offset) with
received_at as a UTC timestamp, reject reason, raw text and the typed fields,
computed with DuckDB's own JSON functions, independently of the Spark code.
``valid`` restricts it to valid messages; ``object_texts`` holds the ten
fields as text for every message whose value is one JSON object.
"""

DECODED_MESSAGES_SQL = r"""
WITH msgs AS (
  SELECT topic_partition, msg_offset,
         any_value(timezone('UTC', received_at)) AS received_at,
         any_value(msg_value) AS msg_value
  FROM feed_messages GROUP BY topic_partition, msg_offset
), texts AS (
  SELECT *, decode(msg_value) AS raw FROM msgs
), docs AS (
  SELECT *, CASE WHEN json_valid(raw) THEN raw::JSON END AS j FROM texts
), typed AS (
  SELECT *, json_type(j) AS doc_type, json_type(j, '$.id') AS id_type,
         json_extract_string(j, '$.id') AS id_text
  FROM docs
), ided AS (
  SELECT *,
    CASE WHEN doc_type <> 'OBJECT' THEN NULL
         WHEN id_type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(id_text AS BIGINT)
         WHEN id_type = 'VARCHAR' AND regexp_full_match(id_text, '-?[0-9]+')
           THEN TRY_CAST(id_text AS BIGINT) END AS id
  FROM typed
), decoded AS (
  SELECT topic_partition, msg_offset, received_at, raw,
    CASE WHEN msg_value IS NULL THEN 'null_value'
         WHEN j IS NULL THEN 'bad_json'
         WHEN doc_type <> 'OBJECT' THEN 'not_object'
         WHEN id_type IS NULL OR id_type = 'NULL' THEN 'missing_id'
         WHEN id IS NULL THEN 'bad_id' END AS reason,
    doc_type = 'OBJECT' AS is_object,
    id,
    json_extract_string(j, '$.author') AS author,
    json_extract_string(j, '$.content') AS content,
    CASE WHEN json_type(j, '$.picture_count') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.picture_count') AS INTEGER) END AS picture_count,
    CASE WHEN json_type(j, '$.processed') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.processed') AS INTEGER) END AS processed,
    json_extract_string(j, '$.source') AS source,
    json_extract_string(j, '$.title') AS title,
    json_extract_string(j, '$.topic') AS topic,
    json_extract_string(j, '$.url') AS url,
    json_extract_string(j, '$.crawled_at') AS crawled_text
  FROM ided
), valid AS (
  SELECT topic_partition, msg_offset, received_at, id, author, content, picture_count,
    processed, source, title, topic, url,
    CASE WHEN NOT regexp_full_match(crawled_text,
           '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?([+-][0-9]{2}:[0-9]{2}|Z)?')
           THEN NULL
         WHEN regexp_matches(crawled_text, '([+-][0-9]{2}:[0-9]{2}|Z)$')
           THEN timezone('UTC', TRY_CAST(crawled_text AS TIMESTAMPTZ))
         ELSE TRY_CAST(crawled_text AS TIMESTAMP) END AS crawled_at
  FROM decoded WHERE reason IS NULL
), object_texts AS (
  SELECT topic_partition, msg_offset, received_at,
    json_extract_string(j, '$.id') AS id, json_extract_string(j, '$.author') AS author,
    json_extract_string(j, '$.content') AS content,
    json_extract_string(j, '$.picture_count') AS picture_count,
    json_extract_string(j, '$.processed') AS processed,
    json_extract_string(j, '$.source') AS source, json_extract_string(j, '$.title') AS title,
    json_extract_string(j, '$.topic') AS topic, json_extract_string(j, '$.url') AS url,
    json_extract_string(j, '$.crawled_at') AS crawled_at
  FROM typed WHERE doc_type = 'OBJECT'
)
"""

# Token rule in DuckDB terms: delete non-letters except separators, split on separator runs.
DUCKDB_TOKENS = (
    "list_filter(regexp_split_to_array(regexp_replace(coalesce({text}, ''), "
    "'[^\\p{{L}}\\p{{M}} \\t\\n\\r\\f\\v]', '', 'g'), '[ \\t\\n\\r\\f\\v]+'), lambda x: x <> '')"
)


def duckdb_tokens(text: str) -> str:
    return DUCKDB_TOKENS.format(text=text)


# Epoch-aligned 50-second window start of a UTC timestamp column.
def duckdb_window_start(ts: str) -> str:
    return f"make_timestamp((epoch_us({ts}) // 50000000) * 50000000)"
