"""Typing, timing and summarising of landed sensor readings.

A landing file holds text. Typing is done with built-in column expressions
only: a bad cell becomes NULL and never fails the load or changes a type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monsoon.functions.timeops import instant_literal, parse_offset_timestamp, utc_date
from monsoon.operators.dedupe import first_copy
from monsoon.operators.quality import validate_sensor_rows
from monsoon.schemas import SENSOR_FIELDS, SENSOR_MEASURES

# Files the loader takes: names ending in '.csv', compared case-sensitively.
CSV_SUFFIX = ".csv"
# A plain decimal number: optional sign, digits, optional point and digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"

LINEAGE = ["file_name", "line_no"]


def is_csv_name(name: Column | str) -> Column:
    c = F.col(name) if isinstance(name, str) else name
    return c.endswith(CSV_SUFFIX)


def is_header_line() -> Column:
    """A line whose six fields are the header names (a header repeated inside a file)."""
    cond = F.lit(True)
    for f in SENSOR_FIELDS:
        cond = cond & (F.col(f) == F.lit(f))
    return F.coalesce(cond, F.lit(False))


def parse_measure(text: Column | str) -> Column:
    """A measure as a double if, trimmed, it is a plain decimal number; else NULL."""
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    return F.when(t.rlike(PLAIN_DECIMAL), t.cast("double"))


def type_sensor_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed readings of the '.csv' lines of a landing folder, lineage kept.

    Lines of other files and repeated header lines are skipped; every other
    line becomes one row, repeats kept. Ids and locations keep their text
    (empty text is NULL), times must carry a zone offset, and measures must be
    plain decimals. ``keep`` names further columns to pass on.
    """
    csv = lines.where(is_csv_name("file_name") & ~is_header_line())
    return csv.select(
        "file_name",
        "line_no",
        F.nullif(F.col("Sensor_id"), F.lit("")).alias("Sensor_id"),
        F.nullif(F.col("location"), F.lit("")).alias("location"),
        parse_offset_timestamp("timestamp").alias("timestamp"),
        *[parse_measure(m).alias(m) for m in SENSOR_MEASURES],
        *keep,
    )


def sensor_reading_times(lines: DataFrame) -> DataFrame:
    """Every line's time text next to the UTC instant it names (NULL if it names none)."""
    return lines.select(
        "file_name",
        "line_no",
        F.col("timestamp").alias("timestamp_text"),
        parse_offset_timestamp("timestamp").alias("reading_time"),
    )


def drop_repeated_readings(readings: DataFrame) -> DataFrame:
    """One row per group of readings equal in all six data columns, the first landed.

    "First" is the smallest ``file_name``, then ``line_no``. Readings of one
    sensor at one time with different values are all kept.
    """
    out = first_copy(readings, SENSOR_FIELDS, LINEAGE)
    return out.select(*LINEAGE, *SENSOR_FIELDS)


def daily_sensor_summary(readings: DataFrame) -> DataFrame:
    """Per sensor and UTC day: count, temperature range and mean, mean humidity, total rain.

    Input rows are deduplicated and validated first; only valid rows count.
    """
    clean = validate_sensor_rows(drop_repeated_readings(readings)).where(F.col("valid"))
    return clean.groupBy(
        "Sensor_id", utc_date("timestamp").alias("day")
    ).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("temp_celsius").alias("min_temp"),
        F.max("temp_celsius").alias("max_temp"),
        F.avg("temp_celsius").alias("avg_temp"),
        F.avg("humidity_percent").alias("avg_humidity"),
        F.sum("rain_mm").alias("total_rain_mm"),
    )


def landing_manifest(
    files: DataFrame, readings: DataFrame, cutoff_micros: int
) -> DataFrame:
    """The '.csv' files modified at or before the cutoff, with their reading counts.

    Files that land after the cutoff are left for the next run. Counts are
    partial aggregates per file, joined to the listing (one row per file on
    each side).
    """
    listed = files.where(
        is_csv_name("file_name") & (F.col("modified_at") <= instant_literal(cutoff_micros))
    ).select("file_name", "modified_at")
    counts = readings.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))
    return listed.join(counts, "file_name", "left").select(
        "file_name", "modified_at", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )
