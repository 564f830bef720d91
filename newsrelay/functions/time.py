"""Time expressions: epoch-aligned windows, archive file names, look-back bounds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Length of the counting windows used by the dashboard and the stream jobs.
WINDOW = "50 seconds"
WINDOW_SECONDS = 50


def window_start(ts: Column, size: str = WINDOW) -> Column:
    """Start of the epoch-aligned tumbling window holding ``ts`` ([start, end))."""
    return F.window(ts, size).start


def window_end(start: Column, seconds: int = WINDOW_SECONDS) -> Column:
    return start + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))


def archive_name(ts: Column) -> Column:
    """Landing file name ``Y_M_D_h_m_s_micros.csv`` of an arrival time, no zero padding.

    2024-01-02 03:04:05.000060 gives ``2024_1_2_3_4_5_60.csv``. Needs a UTC session.
    """
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    return F.concat(F.date_format(ts, "y_M_d_H_m_s"), F.lit("_"), micros.cast("string"),
                    F.lit(".csv"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, fractions kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def lookback_bounds(now: dt.datetime, days: int = 1) -> tuple[Column, Column]:
    """``[now - days, now]`` as timestamp literals, truncated to whole seconds."""
    now = now.replace(microsecond=0)
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    start = now - dt.timedelta(days=days)
    return F.lit(start).cast("timestamp"), F.lit(now).cast("timestamp")


def stamp_arrival(df, clock: Column | None = None, name: str = "time_received"):
    """Add the arrival time: the micro-batch's processing time, or an injected clock column.

    ``current_timestamp()`` is one value per query (per micro-batch in a
    stream), so every row of a batch shares it; tests pass ``clock``.
    """
    return df.withColumn(name, clock if clock is not None else F.current_timestamp())
