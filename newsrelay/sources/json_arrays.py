"""Elements of JSON arrays of any size and layout, read by many tasks.

An array may stand on one line, on a line for each element, or be indented,
so no separator tells where an element ends. The text is cut into blocks. A
first pass notes for each block what it does to the reader's state: how deep
the brackets go and whether a string is open, for each state it may begin in.
Chaining these short notes gives every block its true state. A second pass
then cuts the blocks at the commas of the outermost array, and elements that
cross a border are put together again.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from newsrelay.session import staged

BLOCK_BYTES = 1 << 20

# States between two blocks: outside a string, inside one, and inside one after a backslash.
OUTSIDE, INSIDE, ESCAPED = range(3)
STRING_REST = re.compile(rb'[^"\\]*+(?:\\.[^"\\]*+)*+("?)', re.S)
MARK = re.compile(rb'["\[\]{},]')


class Scan:
    """Brackets and commas of a block outside strings, and the state it ends in."""

    def __init__(self, data: bytes, state: int):
        self.data, self.state = data, state

    def __iter__(self) -> Iterator[tuple[int, bytes]]:
        data, place = self.data, 0
        if self.state != OUTSIDE and data:
            place = self._string(1 if self.state == ESCAPED else 0)
        while place is not None and (found := MARK.search(data, place)):
            if found[0] == b'"':
                place = self._string(found.end())
            else:
                yield found.start(), found[0]
                place = found.end()

    def _string(self, start: int) -> int | None:
        """Where the string ends that is open at ``start``; None if it goes on in the next block."""
        rest = STRING_REST.match(self.data, start)
        if rest[1]:
            self.state = OUTSIDE
            return rest.end()
        self.state = ESCAPED if rest.end() < len(self.data) else INSIDE
        return None


def note(data: bytes, state: int) -> tuple[int, int, list[int], list[int]]:
    """(end state, change of depth, depths and numbers of what begins an element): depths are relative to the start."""
    depth, begins, scan = 0, Counter(), Scan(data, state)
    for _, mark in scan:
        if mark in b"[{":
            begins[depth] += 1  # begins the first element if this is the outermost bracket
            depth += 1
        elif mark in b"]}":
            depth -= 1
        else:
            begins[depth - 1] += 1
    return scan.state, depth, list(begins), list(begins.values())


def cut(data: bytes, state: int, depth: int, count: int) -> Iterator[tuple[int, bytes, bool, bool]]:
    """(element number, its bytes, whether it begins and ends here, whether the array is broken) of a block."""
    start, whole = 0, False
    for place, mark in Scan(data, state):
        if mark in b"[{":
            if depth == 0:
                if data[start:place].strip() or mark != b"[" or count:
                    yield 0, b"", True, True
                count, start, whole = count + 1, place + 1, True
            depth += 1
        elif mark in b"]}":
            depth -= 1
            if depth == 0:
                yield count, data[start:place], whole, mark != b"]"
                start = place + 1
        elif depth == 1:
            yield count, data[start:place], whole, False
            count, start, whole = count + 1, place + 1, True
        elif depth == 0:
            yield 0, b"", True, True
    if depth > 0:
        yield count, data[start:], False, False
    elif depth < 0 or data[start:].strip():
        yield 0, b"", True, True


def _rows(batch: pa.RecordBatch) -> Iterator[list]:
    """Rows of a batch one at a time, so that only one long text is copied at once."""
    for k in range(batch.num_rows):
        yield [column[k].as_py() for column in batch.columns]


def file_blocks(spark: SparkSession, paths: str | list[str], one_array: bool = False) -> DataFrame:
    """(dump, part, block, data) of JSON files; each file is an array, or all of them are one array in path order.

    Files are read in splits. Spark needs some separator to split at; a closing
    brace is never far, wherever it stands, and is put back.
    """
    pieces = spark.read.text(paths, lineSep="}").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.col("value").cast("binary").alias("data"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, block, held, size = None, 0, [], 0

        def made() -> pa.RecordBatch:
            file, start = current
            return pa.RecordBatch.from_pydict({"dump": ["" if one_array else file], "part": [f"{file} {start:020d}"],
                                               "block": [block], "data": [b"".join(held)]})

        for batch in batches:
            for file, start, data in _rows(batch):
                if (file, start) != current or size >= BLOCK_BYTES:
                    if held:
                        yield made()
                    block = block + 1 if (file, start) == current else 0
                    held, size = [], 0
                if start or block or held:
                    held.append(b"}")
                current = file, start
                held.append(data)
                size += len(data) + 1
        if held:
            yield made()

    return pieces.mapInArrow(run, "dump string, part string, block bigint, data binary")


def value_blocks(dumps: DataFrame, key: str, content: str) -> DataFrame:
    """(dump, part, block, data) of arrays that stand in a table, one in each row; long ones are spread over tasks."""
    last = F.greatest(F.lit(0), F.floor((F.length(content) - 1) / BLOCK_BYTES))
    pieces = F.transform(F.sequence(F.lit(0).cast("long"), last), lambda block: F.substring(
        F.col(content), (block * BLOCK_BYTES + 1).cast("int"), F.lit(BLOCK_BYTES)))
    return dumps.select(F.col(key).cast("string").alias("dump"), F.lit("").alias("part"), F.posexplode(pieces).alias(
        "block", "data")).withColumn("block", F.col("block").cast("long")).repartition("dump", "block")


NOTE = "struct<state:int,depth:int,places:array<int>,begins:array<int>>"
_PLACE = [("dump", pa.string()), ("part", pa.string()), ("block", pa.int64())]
START = pa.schema([*_PLACE, ("state", pa.int32()), ("depth", pa.int32()), ("count", pa.int64()), ("only", pa.bool_()),
                   ("ended", pa.bool_())])
PIECE = pa.schema([*_PLACE, ("element_no", pa.int64()), ("value", pa.binary()), ("whole", pa.bool_()),
                   ("only", pa.bool_()), ("broken", pa.bool_())])


def _record_batch(rows: list, schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(column, type=field.type) for column, field in zip(columns, schema)],
                                      schema=schema)


def noted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks with what each does to the reader's state, in place of their data."""
    kind = pa.struct([("state", pa.int32()), ("depth", pa.int32()), ("places", pa.list_(pa.int32())),
                      ("begins", pa.list_(pa.int32()))])
    for batch in batches:
        found = [[dict(zip(("state", "depth", "places", "begins"), note(data, state))) for state in range(3)]
                 for data, in _rows(batch.select(["data"]))]
        yield pa.RecordBatch.from_arrays([batch["dump"], batch["part"], batch["block"], pa.array(found, type=pa.list_(kind))],
                                         names=["dump", "part", "block", "notes"])


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Elements, and parts of elements, of blocks whose starting states are known."""
    for batch in batches:
        rows, size = [], 0
        for dump, part, block, data, state, depth, count, only, ended in _rows(batch):
            rows += [(dump, part, block, number, value, whole, only, broken)
                     for number, value, whole, broken in cut(data, state, depth, count)]
            if not ended:
                rows.append((dump, part, block, 0, b"", True, only, True))
            size += len(data)
            if size >= BLOCK_BYTES:
                yield _record_batch(rows, PIECE)
                rows, size = [], 0
        yield _record_batch(rows, PIECE)


def _starts(blocks: DataFrame) -> DataFrame:
    """The state every block begins in, and for its whole dump the number of elements and whether it is closed."""
    def chained(rows: list[tuple]) -> pa.RecordBatch:
        state, depth, count, found = OUTSIDE, 0, 0, []
        for *place, notes in rows:
            found.append([*place, state, depth, count])
            effect = notes[state]
            count += sum(n for at, n in zip(effect["places"], effect["begins"]) if at + depth == 0)
            state, depth = effect["state"], depth + effect["depth"]
        ended = state == OUTSIDE and depth == 0 and count > 0
        return _record_batch([[*row, count == 1, ended] for row in found], START)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if rows and rows[-1][0] != row[0]:
                    yield chained(rows)
                    rows = []
                rows.append(row)
        if rows:
            yield chained(rows)

    notes = blocks.mapInArrow(noted, f"dump string, part string, block bigint, notes array<{NOTE}>")
    return notes.repartition("dump").sortWithinPartitions("dump", "part", "block").mapInArrow(run, from_arrow_schema(START))


def elements(blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(dump, element_no, value) of all arrays, and the dumps (dump) that are not one closed array.

    Numbers count from 1; values are the bytes between the commas, and may
    still be no valid JSON. An empty array has no element.
    """
    starts = staged(_starts(blocks), "json-blocks")
    found = staged(blocks.join(starts, ["dump", "part", "block"]).mapInArrow(pieces, from_arrow_schema(PIECE)), "json-elements")
    parts = F.array_sort(F.collect_list(F.struct("part", "block", "value")))
    joined = found.where("not whole and element_no > 0").groupBy("dump", "element_no", "only").agg(
        F.aggregate(parts, F.lit(b""), lambda text, piece: F.concat(text, piece["value"])).alias("value"))
    whole = found.where("whole and element_no > 0").select("dump", "element_no", "only", "value").union(joined)
    blank = F.btrim(F.col("value").cast("string"), F.lit(" \t\r\n")) == ""
    return (whole.where(~(F.col("only") & blank)).select("dump", "element_no", "value"),
            found.where("broken").select("dump").distinct())
