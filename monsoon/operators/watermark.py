"""Load watermark: read it, bound a source with it, advance it.

The watermark is the high-water mark of ``loaded_time`` already loaded. It is
read as the greatest non-NULL tracker value, so row order and NULL rows in the
control table do not matter, and an empty tracker means "no lower bound".
Only this one scalar reaches the Spark driver; it travels as epoch
microseconds so no host or session time zone can shift it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monsoon.functions.timeops import instant_literal

TRACKER_COLUMN = "last_loaded_time"


def read_watermark(tracker: DataFrame, column: str = TRACKER_COLUMN) -> DataFrame:
    """One row, ``watermark``: the greatest non-NULL tracker value, or NULL."""
    return tracker.agg(F.max(column).alias("watermark"))


def watermark_micros(tracker: DataFrame, column: str = TRACKER_COLUMN) -> int | None:
    """The stored watermark as epoch microseconds (``None`` when there is none)."""
    row = tracker.agg(F.unix_micros(F.max(column)).alias("w")).first()
    return None if row is None else row["w"]


def newer_than(df: DataFrame, micros: int | None, column: str = "loaded_time") -> DataFrame:
    """Rows strictly newer than the watermark; equal and NULL times are dropped.

    With no watermark every row is kept, NULL times included. The bound is a
    literal, so Catalyst pushes it into the source scan (a Parquet
    ``PushedFilters`` entry or a JDBC ``WHERE`` clause).
    """
    if micros is None:
        return df
    return df.where(F.col(column) > instant_literal(micros))


def within_range(
    df: DataFrame, start: int | None, end: int | None, column: str = "loaded_time"
) -> DataFrame:
    """Rows with ``start < column <= end``; a missing start means unbounded below.

    A missing end means there is nothing new, so no row qualifies; NULL times
    never fall inside a range.
    """
    if end is None:
        return df.where(F.lit(False))
    return newer_than(df, start, column).where(F.col(column) <= instant_literal(end))


def next_watermark_column(
    current: Column | str, previous_micros: int | None
) -> Column:
    """Aggregate expression of the next watermark: never below the previous one."""
    cur = F.col(current) if isinstance(current, str) else current
    return F.greatest(F.max(cur), instant_literal(previous_micros))


def advance_watermark(
    increment: DataFrame, previous_micros: int | None, column: str = "loaded_time"
) -> DataFrame:
    """One row, ``new_watermark``: the newest loaded time, never moving backwards.

    An empty increment (or one with only NULL times) keeps the previous value;
    ``greatest`` skips NULLs, so a NULL time never affects the result.
    """
    return increment.agg(next_watermark_column(column, previous_micros).alias("new_watermark"))


def rows_on_watermark(
    rows: DataFrame, tracker: DataFrame, column: str = "loaded_time"
) -> DataFrame:
    """Rows whose time equals a stored watermark second, paired with that value.

    A strict "newer than" load never picks these rows up once the watermark
    equals their time. Tracker values are made distinct first, so a repeated
    value pairs once; the equi-join never matches NULL. The tracker side is a
    small control table: Spark broadcasts it only when its measured size is
    under the broadcast threshold and otherwise plans a shuffle join.
    """
    marks = (
        tracker.select(F.col(TRACKER_COLUMN).alias("watermark"))
        .where(F.col("watermark").isNotNull())
        .distinct()
    )
    return rows.join(marks, rows[column] == marks["watermark"], "inner")
