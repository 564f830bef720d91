"""Articles from archived files: headed CSV with the delimiter ``|||``, each named by its arrival time."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from newsrelay.functions.json_fields import ID_TEXT_PATTERN
from newsrelay.functions.time import archive_name
from newsrelay.schemas import ARTICLE_FIELDS

# A value in quotes, which are doubled inside, or one without; then a delimiter, a line end or the end of the file.
FIELD = re.compile(r'(?:"((?:[^"]++|"")*+)"|(?!")((?:(?!\|\|\||\n).)*+))(\|\|\||\n|\Z)')
RECORD = pa.schema([("file_name", pa.string()), ("record_no", pa.int64()), ("problem", pa.string()),
                    *[(name, pa.string()) for name in ARTICLE_FIELDS]])


def parse_records(text: str) -> list[list[str | None]] | None:
    """The records of a file, header included; None if it is empty or a quote is open or misplaced."""
    records, row, place = [], [], 0
    while place < len(text) or row:
        found = FIELD.match(text, place)
        if found is None:
            return None
        quoted, plain, end = found.groups()
        row.append(plain or None if quoted is None else quoted.replace('""', '"'))
        place = found.end()
        if end != "|||":
            records.append(row)
            row = []
    return records or None


def _rows(name: str, content: bytes) -> Iterator[tuple]:
    nothing = [None] * len(ARTICLE_FIELDS)
    try:
        records = parse_records(content.decode("utf-8"))
    except UnicodeDecodeError:
        records = None
    if records is None:
        yield name, None, "unreadable_file", *nothing
        return
    header = records[0]
    places = [header.index(field) if field in header else None for field in ARTICLE_FIELDS]
    for number, record in enumerate(records[1:], 1):
        if len(record) != len(header):
            yield name, number, "other_field_count", *nothing
        else:
            yield name, number, None, *[None if place is None else record[place] for place in places]


def arrival_time(file_name: Column) -> Column:
    """The time that an archived file is named by, to the microsecond; NULL for any other name."""
    parts = F.split(F.regexp_replace(file_name, r"\.csv$", ""), "_")
    numbers = [F.get(parts, F.lit(k)).try_cast("int") for k in range(7)]
    seconds = (numbers[5] + numbers[6] / F.lit(1_000_000).cast("decimal(10,0)")).cast("decimal(16,6)")
    time = F.try_make_timestamp(*numbers[:5], seconds)
    return F.when(archive_name(time) == file_name, time)


def archived_records(files: DataFrame) -> DataFrame:
    """One row per record of archived files (file_name, content), the ten fields as text, found by their header.

    Missing fields are NULL, others are ignored. ``problem`` marks records
    with more or fewer fields than the header, and files that cannot be read
    at all. Files that are not named by an arrival time are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"].to_pylist()):
                columns = list(zip(*_rows(name, content))) or [[]] * len(RECORD)
                yield pa.RecordBatch.from_arrays([pa.array(column, type=field.type) for column, field in
                                                  zip(columns, RECORD)], schema=RECORD)

    named = files.where(arrival_time(F.col("file_name")).isNotNull()).select("file_name", "content")
    return named.mapInArrow(run, from_arrow_schema(RECORD)).withColumn("arrived_at", arrival_time(F.col("file_name")))


def latest_versions(records: DataFrame) -> DataFrame:
    """Per article id, its fields in the record that arrived last, that time, and how many records it has."""
    usable = records.where(F.col("problem").isNull() & F.col("id").rlike(ID_TEXT_PATTERN)).withColumn(
        "id", F.col("id").try_cast("bigint")).where("id is not null")
    fields = [*ARTICLE_FIELDS[1:], "arrived_at"]
    latest = usable.groupBy("id").agg(F.max_by(F.struct(*fields), F.struct("arrived_at", "record_no")).alias("last"),
                                      F.count(F.lit(1)).alias("versions"))
    return latest.select("id", "last.*", "versions")


def shared_arrivals(records: DataFrame) -> DataFrame:
    """Files that hold more than one message, with the ids of all their messages in order."""
    whole = records.where(F.col("problem").isNull())
    found = whole.groupBy("file_name", "arrived_at").agg(
        F.count(F.lit(1)).alias("messages"), F.array_sort(F.collect_list(F.struct("record_no", "id"))).alias("found"))
    return found.where("messages > 1").select("file_name", "arrived_at", "messages", F.col("found.id").alias("ids"))
