"""Faulty sensors and changed producers, on made-up readings and messages."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from monsoon.plans import diagnostics
from monsoon.schemas import MESSAGE

NOON = datetime(2025, 6, 8, 12, 0, tzinfo=timezone.utc)
READING = (
    "file_name string, line_no int, Sensor_id string, location string, timestamp timestamp, temp_celsius double"
)


def readings(spark, *rows):
    return spark.createDataFrame([("f.csv", n, *row) for n, row in enumerate(rows, 1)], READING)


def topic(spark, *values):
    rows = [(None, v.encode(), "t", 0, n, NOON + timedelta(hours=n), 0) for n, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE)


def test_median_of_an_even_day_and_the_margin_itself(spark):
    rows = [("s", "x", NOON, t) for t in (10.0, 20.0, 45.0, -15.1)] + [("t", "x", NOON, 50.0)]
    rows += [("s", "x", NOON + timedelta(days=1), t) for t in (0.0, 0.0, 30.0)]
    got = diagnostics.outlying_readings(readings(spark, *rows)).collect()
    assert [(r.temp_celsius, r.median_temp, r.departure) for r in got] == [(-15.1, 15.0, -30.1)]


def test_a_reading_takes_the_newest_observation_up_to_its_own_moment(spark):
    def said(city, time, kelvin):
        return f'{{"city": "{city}", "location_timestamp": "{time:%Y-%m-%dT%H:%M:%SZ}", "temperature": {kelvin}}}'

    day = timedelta(days=1)
    weather = topic(
        spark,
        said("Pune", NOON, 280.15),
        said("Pune", NOON, 300.15),
        said("Pune", NOON - 9 * day, 273.15),
        said("Pune", NOON + timedelta(seconds=1), 290.15),
        said("Goa", NOON, "null"),
    )
    rows = [
        ("a", "Pune", NOON, 8.0),
        ("b", "Pune", NOON - timedelta(seconds=1), 1.0),
        ("c", "Pune", NOON - 10 * day, 1.0),
        ("d", "Goa", NOON, 1.0),
        ("e", None, NOON, 1.0),
    ]
    got = {r.Sensor_id: r for r in diagnostics.with_weather(readings(spark, *rows), weather).collect()}
    assert {k: (r.observed_celsius, r.difference) for k, r in got.items()} == {
        "a": (7.0, 1.0),
        "b": (0.0, 1.0),
        "c": (None, None),
        "d": (None, None),
        "e": (None, None),
    }


def test_kinds_of_values_and_missing_fields_add_up(spark):
    messages = topic(
        spark,
        '{"city": "a", "City": 1, "humidity": 62.0, "pressure": 62, "extra": [1], "wind_speed": 6e1}',
        '{"city": null, "city": "b", "humidity": "62", "pressure": {}, "latitude": true}',
        "{}",
        "[1]",
        '{"city": ',
    )
    got = {(r.field, r.kind): r.messages for r in diagnostics.field_kinds(messages).collect()}
    assert got[("City", "integer")] == got[("extra", "array")] == got[("wind_speed", "number")] == 1
    assert (got[("humidity", "number")], got[("humidity", "string")], got[("humidity", "missing")]) == (1, 1, 1)
    assert (got[("pressure", "integer")], got[("pressure", "object")], got[("latitude", "boolean")]) == (1, 1, 1)
    for field in diagnostics.OBSERVATION_FIELDS:
        assert sum(n for (name, _), n in got.items() if name == field) == 3


def test_field_kinds_parse_each_message_once(spark, sf001):
    found = diagnostics.observation_field_drift(spark, sf001)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
