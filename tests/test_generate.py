"""Generated tables are reproducible for any partitioning and stay in range."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from monsoon.operators.quality import validate_sensor_rows, validate_station_days
from monsoon.sources.generate import generate_sensor_readings, generate_station_days

AT = datetime(2025, 6, 8, 10, 0, 0, 700000, tzinfo=timezone.utc)


def test_station_days_are_reproducible_and_valid(spark):
    a = generate_station_days(spark, 2000, 7, AT)
    b = generate_station_days(spark, 2000, 7, AT).repartition(13)
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))
    assert validate_station_days(a).where("NOT valid").count() == 0
    spread = a.select((F.col("max_temp") - F.col("min_temp")).alias("d")).agg(F.min("d"), F.max("d")).first()
    assert spread[0] >= 0.99 and spread[1] <= 15.01
    assert a.select(F.unix_micros("loaded_time") % 1_000_000).distinct().first()[0] == 0


def test_sensor_readings_are_reproducible_and_valid(spark):
    a = generate_sensor_readings(spark, 2000, 3, AT)
    b = generate_sensor_readings(spark, 2000, 3, AT).coalesce(1)
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))
    assert validate_sensor_rows(a).where("NOT valid").count() == 0
    assert generate_sensor_readings(spark, 50, 4, AT).exceptAll(a.limit(50)).count() > 0
