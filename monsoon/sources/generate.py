"""Reproducible generators of station-day and sensor-reading tables at any size.

Every value is drawn from a hash of (seed, column, row id), so a row's
values do not depend on how the rows are partitioned: the same seed gives the
same table on one core or a thousand. Values are drawn as whole tenths or
hundredths and then divided, so no rounding step can differ between engines.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.functions.timeops import instant_literal, to_micros, truncate_to_second

# Invented place names used for the location of generated sensor readings.
PLACE_NAMES = [
    "Ashmere", "Brookvale", "Cindergate", "Dunmarsh", "Eastholm", "Fernwick",
    "Glenport", "Harrowfield", "Ironbridge", "Juniper Bay", "Kestrel Point",
    "Larkspur", "Millbrook", "Northwold", "Oakhaven", "Pinecrest",
]


def _draw(seed: int, column: str, lo: int, hi: int) -> Column:
    """A whole number in ``[lo, hi]`` from the hash of (seed, column, id)."""
    h = F.xxhash64(F.lit(seed), F.lit(column), F.col("id"))
    return F.lit(lo) + F.pmod(h, F.lit(hi - lo + 1))


def generate_station_days(
    spark: SparkSession, rows: int, seed: int, inserted_at: datetime, as_of: date | None = None
) -> DataFrame:
    """Station days: ids S1000 to S9999, a date within the year before ``as_of``,
    ``max_temp`` 1 to 15 above ``min_temp``, all stamped with one insert time.
    """
    as_of = as_of or inserted_at.date()
    min_tenths = _draw(seed, "min_temp", -100, 300)
    spread_tenths = _draw(seed, "spread", 10, 150)
    return spark.range(rows).select(
        F.concat(F.lit("S"), _draw(seed, "station", 1000, 9999).cast("string")).alias("station_id"),
        F.date_sub(F.lit(as_of), _draw(seed, "date", 0, 365).cast("int")).alias("date"),
        (min_tenths / 10).alias("min_temp"),
        ((min_tenths + spread_tenths) / 10).alias("max_temp"),
        (_draw(seed, "humidity", 3000, 9000) / 100).alias("avg_humidity"),
        (_draw(seed, "precipitation", 0, 2000) / 100).alias("precipitation_mm"),
        truncate_to_second(instant_literal(to_micros(inserted_at))).alias("loaded_time"),
    )


def generate_sensor_readings(
    spark: SparkSession, rows: int, seed: int, read_at: datetime
) -> DataFrame:
    """Sensor readings: ids Sensor_1000 to Sensor_9999, an invented place,
    one reading time, temperature -10 to 60, humidity 30 to 90, rain 200 to 2000.
    """
    places = F.array(*[F.lit(p) for p in PLACE_NAMES])
    return spark.range(rows).select(
        F.concat(F.lit("Sensor_"), _draw(seed, "sensor", 1000, 9999).cast("string")).alias(
            "Sensor_id"
        ),
        F.element_at(places, (_draw(seed, "place", 1, len(PLACE_NAMES))).cast("int")).alias(
            "location"
        ),
        truncate_to_second(instant_literal(to_micros(read_at))).alias("timestamp"),
        (_draw(seed, "temp", -100, 600) / 10).alias("temp_celsius"),
        (_draw(seed, "humidity", 3000, 9000) / 100).alias("humidity_percent"),
        (_draw(seed, "rain", 20000, 200000) / 100).alias("rain_mm"),
    )
