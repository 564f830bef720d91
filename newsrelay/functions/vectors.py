"""Vector expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dominant(values: Column) -> Column:
    """0-based position of the largest element, the first one on ties.

    NULL elements are skipped and NaN ranks above every number; a NULL or
    empty array, or one of NULLs only, gives NULL. Native, so it stays in
    whole-stage codegen (no Python argmax).
    """
    return (F.array_position(values, F.array_max(values)) - F.lit(1)).cast("int")
