"""CSV dialects, JSON dumps, publishing and compaction on hand-built files."""

from __future__ import annotations

import datetime as dt
import json
import os
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from newsrelay.plans.compaction import compact_new_files
from newsrelay.operators.store import latest_labels
from newsrelay.session import fresh_dir
from newsrelay.operators.labels import label_lines, read_files
from newsrelay.sources import json_arrays
from newsrelay.streaming.jobs import ARCHIVE_SCHEMA

TRICKY = [None, "\\N", "\\\\N", "\\", "", " padded ", "a|||b", "ends|", "|starts", 'q"uote', "line\nfeed",
          "cr\r\nlf", "lone\rcr", "a,b", "Nội", "Nội", "||", "\t"]


def _write_dump(path, elements):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "dump.json"), "w", encoding="utf-8") as out:
        json.dump(elements, out, ensure_ascii=False)


def test_compaction_does_not_start_a_task_for_every_entry(spark):
    root, context = fresh_dir(spark, "compaction-tasks-test"), spark.sparkContext
    for k in range(60):
        os.makedirs(f"{root}/landing/file_name=2024_3_1_0_0_{k}_0.csv")
        with open(f"{root}/landing/file_name=2024_3_1_0_0_{k}_0.csv/part-0.csv", "w", encoding="utf-8") as out:
            out.write("|||".join(ARCHIVE_SCHEMA.fieldNames()) + "\n" + "|||".join(["0", str(k), *"123456789", "t"]) + "\n")
    context.setJobGroup("compaction-tasks", "compaction")
    try:
        run = compact_new_files(spark, f"{root}/landing", f"{root}/ledger", f"{root}/batches")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert run.batch.count() == 60
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup("compaction-tasks")
              for stage in tracker.getJobInfo(job).stageIds]
    assert 0 < max(stage.numTasks for stage in stages if stage) <= 4 * context.defaultParallelism


def json_or_none(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return None


# Made up for the test: strings full of what has a meaning in JSON outside of them.
ARTICLES = [{"id": str(k), "title": t, "tags": [{"a": [1, {}]}]} for k, t in enumerate(
    ["", "}", "{[\"", 'q"\\"', "\\", "\\\\", "a,b", "],", "  " * 40, "Nội dung ấy\n\r\n", "é" * 50, "}}}}", "[[["])]
BROKEN = ["", " ", "{}", "[", "[1", "[1,]", "[,1]", "[1}", "[1] 2", "[1][2]", "[1]]", "x[1]", '["a]', "[1 2]", '[{"id":1]', "null",
          '[{"id":"1"},{"id":"2","ti']


@pytest.mark.parametrize("block", [1, 2, 7, 64, 1 << 20])
def test_json_arrays_in_any_layout(spark, monkeypatch, block):
    monkeypatch.setattr(json_arrays, "BLOCK_BYTES", block)
    layouts = [json.dumps(ARTICLES), json.dumps(ARTICLES, indent=3, ensure_ascii=False).replace("\n", "\r\n"),
               "[\n" + ",\n".join(json.dumps(a, ensure_ascii=False, separators=(",", ":")) for a in ARTICLES) + "\n]\n"]
    good = [*layouts, "[]", " [ \n ] ", "[null, 3, [4, [5]]]", "[[]]", '[" "]']
    rows = [(k, text.encode()) for k, text in enumerate(good + BROKEN)]
    blocks = json_arrays.value_blocks(spark.createDataFrame(rows, "n int, content binary"), "n", "content")
    found, broken = json_arrays.elements(blocks)
    values: dict[int, dict[int, object]] = {k: {} for k in range(len(rows))}
    unreadable = {int(r["dump"]) for r in broken.collect()}
    for row in found.collect():
        value = json_or_none(bytes(row["value"]).decode())
        if value is None and bytes(row["value"]).strip() != b"null":
            unreadable.add(int(row["dump"]))
        values[int(row["dump"])][row["element_no"]] = value
    assert unreadable == set(range(len(good), len(rows)))
    for k, text in enumerate(good):
        assert [values[k][n] for n in sorted(values[k])] == json.loads(text)
        assert sorted(values[k]) == list(range(1, len(values[k]) + 1))


def test_label_files_follow_their_headers(spark, tmp_path):
    # made-up files: columns in any order, quoted values, blank and unusable lines
    contents = ["id,topic\r\n5,1\r\n6,x\r\n\r\n5,3", 'topic,score,id\n2,0.5,"7"\n"4","a,b",8\n2.0,1,9\n1\n', "doc,topic\n1,1\n",
                "\ufeffid,topic\n8,-1\n 9,1\n99999999999999999999,1\n3,99999999999\n", "id,topic\n", ""]
    for k, text in enumerate(contents):
        (tmp_path / f"{k}.csv").write_bytes(text.encode())
        os.utime(tmp_path / f"{k}.csv", (1e9 + k, 1e9 + k))
    lines = label_lines(read_files(spark, str(tmp_path))).collect()
    usable = [(r["file_name"][-5], r["line_no"], r["id"], r["topic"]) for r in lines if None not in (r["id"], r["topic"])]
    assert sorted(usable) == [("0", 2, 5, 1), ("0", 5, 5, 3), ("1", 2, 7, 2), ("1", 3, 8, 4), ("3", 2, 8, -1)]
    assert sorted((r["file_name"][-5], r["line_no"]) for r in lines if None in (r["id"], r["topic"])) == [
        ("0", 3), ("0", 4), ("1", 4), ("1", 5), ("2", 2), ("3", 3), ("3", 4), ("3", 5)]
    ordered = label_lines(read_files(spark, str(tmp_path))).withColumn("line_no", F.struct("file_no", "line_no"))
    assert {r["id"]: r["topic"] for r in latest_labels(ordered).collect()} == {5: 3, 7: 2, 8: -1}


def _peak(function, batch):
    """Bytes of Python objects that the function holds at most while its results are taken one by one."""
    tracemalloc.start()
    for _ in function(iter([batch])):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return peak


def _blocks(count):
    """Blocks of 1 MB from the middle of an array, as they come to a task, with the state each begins in."""
    data = (b'"' + b"x" * 1021 + b'",') * 1024
    return pa.RecordBatch.from_pydict({
        "dump": [""] * count, "part": ["p"] * count, "block": list(range(count)), "data": [data] * count,
        "state": [json_arrays.OUTSIDE] * count, "depth": [1] * count, "count": [1 + 1024 * k for k in range(count)],
        "only": [False] * count, "ended": [True] * count})


def test_cutting_an_array_holds_few_blocks_at_once():
    found = [row["element_no"] for batch in json_arrays.pieces(iter([_blocks(3)])) for row in batch.to_pylist()]
    assert sorted(set(found)) == list(range(1, 3074))
    assert _peak(json_arrays.pieces, _blocks(32)) < 8 << 20

def test_reading_an_array_holds_few_blocks_at_once():
    assert _peak(json_arrays.noted, _blocks(32)) < 8 << 20
