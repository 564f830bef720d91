"""Topic labels from raw ``id,topic`` files, whose columns each file's own header places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrelay.functions.json_fields import ID_TEXT_PATTERN

# One field of a comma-separated line, in double quotes or not, with the comma or line end after it.
FIELD = r'("(?:[^"]|"")*"|[^,]*)(?:,|$)'


def read_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """(file_no, file_name, content) of label files in a folder, later changed ones numbered higher."""
    files = spark.read.format("binaryFile").load(paths)
    return files.select(F.struct("modificationTime", "path").alias("file_no"), F.col("path").alias("file_name"), "content")


def fields(line: Column) -> Column:
    """The values of a line, quotes around them taken off."""
    quoted = F.regexp_extract_all(line, F.lit(FIELD), 1)
    return F.transform(quoted, lambda x: F.when(x.startswith('"'), F.replace(F.regexp_replace(x, '^"|"$', ""), F.lit('""'),
                                                                            F.lit('"'))).otherwise(x))


def label_lines(files: DataFrame) -> DataFrame:
    """(file_no, file_name, line_no, line, id, topic) of every line below a header.

    ``id`` and ``topic`` are found by the names in the header, and are NULL
    unless they are whole numbers of ASCII digits within 64 and 32 bits. So
    are all of a file that lacks the column. Lines end in LF or CRLF.
    """
    text = F.regexp_replace(F.make_valid_utf8(F.col("content").cast("string")), "^﻿", "")
    cut = files.select("file_no", "file_name", F.split(text, "\r?\n").alias("lines"))
    lines = cut.select("file_no", "file_name", fields(F.get("lines", F.lit(0))).alias("header"),
                       F.size("lines").alias("last"), F.posexplode("lines").alias("place", "line"))
    # Nothing follows the last line end.
    lines = lines.where((F.col("place") > 0) & ~((F.col("place") == F.col("last") - 1) & (F.col("line") == "")))
    lines = lines.withColumn("values", fields(F.col("line")))

    def number(name: str, kind: str) -> Column:
        value = F.get("values", (F.array_position("header", F.lit(name)) - 1).cast("int"))
        return F.when(value.rlike(ID_TEXT_PATTERN), value.try_cast(kind)).alias(name)

    return lines.select("file_no", "file_name", (F.col("place") + 1).alias("line_no"), "line",
                        number("id", "bigint"), number("topic", "int"))
