"""Archived files against a parser that goes letter by letter."""

from __future__ import annotations

import datetime as dt
import os
import re

import duckdb
import pytest

from newsrelay.operators import archive
from newsrelay.plans import landing
from newsrelay.schemas import ARTICLE_FIELDS
from tests.conftest import data_dir


def letters(text: str) -> list[list[str | None]] | None:
    """All records, or None if a quote stays open."""
    records, row, value, quoted, k = [], [], "", False, 0
    while k < len(text):
        if not value and not quoted and text[k] == '"':
            end = k + 1
            while text[end:end + 1] != '"' or text[end:end + 2] == '""':
                if end >= len(text):
                    return None
                end += 2 if text[end] == '"' else 1
            value, quoted, k = text[k + 1:end].replace('""', '"'), True, end + 1
        elif text.startswith("|||", k) or text[k] == "\n":
            row.append(value if quoted or value else None)
            if text[k] == "\n":
                records.append(row)
                row = []
            value, quoted, k = "", False, k + (1 if text[k] == "\n" else 3)
        else:
            value, k = value + text[k], k + 1
    return records + ([[*row, value if quoted or value else None]] if row or value or quoted else [])


def arrival(name: str) -> dt.datetime | None:
    if not re.fullmatch(r"\d+(_\d+){6}\.csv", name):
        return None
    return dt.datetime(*map(int, name[:-4].split("_")))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_restored_articles_and_shared_arrivals(spark, scale):
    folder = data_dir(scale)
    files = duckdb.sql(f"select file_name, content from '{os.path.join(folder, 'archive_files.parquet')}'").fetchall()
    versions: dict[int, list] = {}
    shared = {}
    for name, content in files:
        records = letters(content.decode()) if arrival(name) else None
        if not records:
            continue
        header, whole = records[0], [r for r in records[1:] if len(r) == len(records[0])]
        rows = [dict(zip(reversed(header), reversed(r))) for r in whole]
        if len(rows) > 1:
            shared[name] = (arrival(name), len(rows), [r.get("id") for r in rows])
        for number, row in enumerate(rows):
            if re.fullmatch("-?[0-9]+", row.get("id") or "") and -2**63 <= int(row["id"]) < 2**63:
                versions.setdefault(int(row["id"]), []).append((arrival(name), number, [row.get(f) for f in ARTICLE_FIELDS[1:]]))
    want = {key: (*max(found, key=lambda v: v[:2])[2], max(found, key=lambda v: v[:2])[0], len(found))
            for key, found in versions.items()}
    assert want and shared
    assert {r["id"]: tuple(r)[1:] for r in landing.restore_articles_from_archive(spark, folder).collect()} == want
    assert {r["file_name"]: (r["arrived_at"], r["messages"], r["ids"])
            for r in landing.entries_with_shared_arrival(spark, folder).collect()} == shared


def test_odd_archive_files(spark):
    # made-up files: open quotes, wrong field counts, delimiters and line ends inside quotes, foreign names
    files = {"2024_3_1_0_0_1_5.csv": 'id|||title|||tags\n"1"|||"a|||""b""\n"|||x\n"2"|||\n"3"||||||"y"',
             "2024_3_1_0_0_2_0.csv": 'title|||id\n""|||1\n', "2024_3_1_0_0_3_0.csv": 'id\n"4', "2024_3_1_0_0_4_0.csv": "",
             "2024_03_1_0_0_4_0.csv": "id\n5\n", "new_batch.csv": "id\n6\n", "2024_2_31_0_0_0_0.csv": "id\n7\n"}
    rows = [(name, text.encode()) for name, text in files.items()]
    records = archive.archived_records(spark.createDataFrame(rows, "file_name string, content binary"))
    found = {r["id"]: (r["title"], r["arrived_at"].microsecond, r["versions"]) for r in archive.latest_versions(records).collect()}
    assert found == {1: ("", 0, 2), 3: (None, 5, 1)}
    assert records.where("problem = 'unreadable_file'").count() == 2
    assert [r["record_no"] for r in records.where("problem = 'other_field_count'").collect()] == [2]
