"""Row checks that route failing rows to quarantine with a reason.

Each validator adds ``reason`` (the first failing check, NULL when all pass)
and ``valid``. ``split_valid`` then separates the destination rows from the
quarantine rows without evaluating the checks twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_failure(checks: Sequence[tuple[Column, str]]) -> Column:
    """The reason of the first check whose failure condition holds, else NULL."""
    expr = None
    for failed, reason in reversed(list(checks)):
        expr = F.when(failed, F.lit(reason)).otherwise(expr if expr is not None else F.lit(None))
    return expr.cast("string")


def with_reason(df: DataFrame, checks: Sequence[tuple[Column, str]]) -> DataFrame:
    out = df.withColumn("reason", first_failure(checks))
    return out.withColumn("valid", F.col("reason").isNull()).select(*df.columns, "valid", "reason")


def outside(c: str, lo: float | None, hi: float | None) -> Column:
    """True when the value is NULL or outside the inclusive bounds."""
    col = F.col(c)
    inside = F.lit(True)
    if lo is not None:
        inside = inside & (col >= F.lit(lo))
    if hi is not None:
        inside = inside & (col <= F.lit(hi))
    return ~F.coalesce(inside, F.lit(False))


def validate_station_days(df: DataFrame) -> DataFrame:
    """Check station days: keys, insert time, temperatures, humidity, precipitation."""
    checks = [
        (F.col("station_id").isNull() | F.col("date").isNull(), "missing_key"),
        (F.col("loaded_time").isNull(), "missing_time"),
        (
            F.col("min_temp").isNull()
            | F.col("max_temp").isNull()
            | (F.col("max_temp") < F.col("min_temp")),
            "bad_temps",
        ),
        (outside("avg_humidity", 0.0, 100.0), "bad_humidity"),
        (outside("precipitation_mm", 0.0, None), "bad_precipitation"),
    ]
    return with_reason(df, checks)


# Plausible sensor reading ranges, inclusive: temperature in degrees Celsius,
# relative humidity in percent, rain in millimetres.
SENSOR_TEMP_RANGE = (-10.0, 60.0)
SENSOR_HUMIDITY_RANGE = (30.0, 90.0)
SENSOR_RAIN_RANGE = (200.0, 2000.0)


def validate_sensor_rows(df: DataFrame) -> DataFrame:
    """Check typed sensor readings: id, time, and the three measure ranges."""
    checks = [
        (F.col("Sensor_id").isNull(), "missing_id"),
        (F.col("timestamp").isNull(), "bad_timestamp"),
        (outside("temp_celsius", *SENSOR_TEMP_RANGE), "bad_temp"),
        (outside("humidity_percent", *SENSOR_HUMIDITY_RANGE), "bad_humidity"),
        (outside("rain_mm", *SENSOR_RAIN_RANGE), "bad_rain"),
    ]
    return with_reason(df, checks)


def split_valid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows without the check columns, failing rows with their reason)."""
    data_cols = [c for c in checked.columns if c not in ("valid", "reason")]
    return (
        checked.where(F.col("valid")).select(*data_cols),
        checked.where(~F.col("valid")),
    )
