"""Run a Python function over the rows of a DataFrame in memory-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 8 << 20


def bounded_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that a slice holds about SLICE_BYTES, and one row at least."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * SLICE_BYTES / max(1, batch.nbytes)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_columns(df: DataFrame, function: Callable[..., list], schema: str) -> DataFrame:
    """``function(*columns)`` gets each column of a slice as a list and returns the new columns as lists.

    Rows never wait for one another, so a partition needs memory for one
    slice at a time, and a lost task only repeats its own partition.
    """
    struct = StructType.fromDDL(schema)
    arrow = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in bounded_slices(batches):
            found = function(*(column.to_pylist() for column in part.columns))
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, type=field.type) for values, field in zip(found, arrow)], schema=arrow)

    return df.mapInArrow(run, struct)


def with_columns(df: DataFrame, inputs: list[str], function: Callable[..., list], schema: str) -> DataFrame:
    """All columns of ``df`` and the new ones; a new column replaces one of the same name, whatever its case."""
    new = StructType.fromDDL(schema)
    names = {field.name.lower() for field in new}
    old = [field for field in df.schema if field.name.lower() not in names]
    arrow = to_arrow_schema(StructType(old + list(new)))
    places = [df.columns.index(field.name) for field in old]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in bounded_slices(batches):
            found = function(*(part.column(name).to_pylist() for name in inputs))
            made = [pa.array(values, type=arrow.field(len(old) + k).type) for k, values in enumerate(found)]
            yield pa.RecordBatch.from_arrays([part.column(k) for k in places] + made, schema=arrow)

    return df.mapInArrow(run, StructType(old + list(new)))
