"""Laws the queries must obey, checked over whole sample tables."""

from __future__ import annotations
from monsoon.operators.dedupe import newest_station_days
from monsoon.operators.sensors import drop_repeated_readings
from monsoon.plans import messages, sensors, station
from monsoon.schemas import SENSOR_FIELDS


def test_station_dedupe_is_idempotent_and_keys_unique(spark, sf001):
    once = station.dedupe_station_days(spark, sf001)
    twice = newest_station_days(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.groupBy("station_id", "date").count().where("count > 1").count() == 0


def test_watermark_never_falls(spark, sf001):
    new = station.next_watermark(spark, sf001).first()[0]
    old = station.read_stored_watermark(spark, sf001).first()[0]
    assert new >= old


def test_sensor_dedupe_leaves_no_equal_readings(spark, sf001):
    once = sensors.unique_sensor_readings(spark, sf001)
    assert once.groupBy(*SENSOR_FIELDS).count().where("count > 1").count() == 0
    assert drop_repeated_readings(once).count() == once.count()
