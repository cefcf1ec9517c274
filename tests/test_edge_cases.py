"""Hand-made rows for the boundary cases of each operator.

All rows here are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from monsoon.functions.codec import decode_observation
from monsoon.functions.timeops import parse_iso_instant, parse_offset_timestamp, shift, to_micros
from monsoon.operators import watermark
from monsoon.operators.dedupe import newest_station_days
from monsoon.operators.observations import number_text
from monsoon.operators.sensors import parse_measure, type_sensor_lines
from monsoon.schemas import API_RESPONSE, SENSOR_LINE, STATION, TRACKER

UTC = timezone.utc


def ts(*parts):
    return datetime(*parts, tzinfo=UTC)


def micros(v):
    return None if v is None else to_micros(v)


@pytest.fixture
def stations(spark):
    def make(rows):
        return spark.createDataFrame(rows, STATION)

    return make


def test_newer_than_drops_equal_and_null_times(spark, stations):
    mark = ts(2025, 6, 16)
    rows = stations(
        [
            ("S1", None, 1.0, 2.0, 50.0, 1.0, mark),
            ("S2", None, 1.0, 2.0, 50.0, 1.0, None),
            ("S3", None, 1.0, 2.0, 50.0, 1.0, ts(2025, 6, 16, 0, 0, 1)),
        ]
    )
    kept = watermark.newer_than(rows, to_micros(mark)).collect()
    assert [r.station_id for r in kept] == ["S3"]
    assert watermark.newer_than(rows, None).count() == 3


@pytest.mark.parametrize("values", [[], [None], [None, None]])
def test_empty_or_null_tracker_means_full_load(spark, values):
    tracker = spark.createDataFrame([(v,) for v in values], TRACKER)
    assert watermark.watermark_micros(tracker) is None
    assert watermark.read_watermark(tracker).first().watermark is None


def test_tracker_order_does_not_matter(spark):
    rows = [(ts(2025, 6, 9),), (None,), (ts(2025, 6, 16),), (ts(2025, 6, 12),)]
    for order in (rows, rows[::-1]):
        tracker = spark.createDataFrame(order, TRACKER)
        assert watermark.watermark_micros(tracker) == to_micros(ts(2025, 6, 16))


def test_watermark_never_moves_back_and_ignores_nulls(spark, stations):
    mark = to_micros(ts(2025, 6, 16))
    empty = stations([])
    got = watermark.advance_watermark(empty, mark).select(F.unix_micros("new_watermark")).first()[0]
    assert got == mark
    older = stations([("S1", None, 1.0, 2.0, 3.0, 4.0, ts(2025, 6, 1)), ("S2", None, 1.0, 2.0, 3.0, 4.0, None)])
    got = watermark.advance_watermark(older, mark).select(F.unix_micros("new_watermark")).first()[0]
    assert got == mark
    assert watermark.advance_watermark(empty, None).first().new_watermark is None


def test_dedupe_keeps_newest_and_breaks_ties_on_values(spark, stations):
    t1, t2 = ts(2025, 6, 20), ts(2025, 6, 21)
    rows = stations(
        [
            ("S1", None, 1.0, 2.0, 3.0, 4.0, t1),
            ("S1", None, 9.0, 9.0, 9.0, 9.0, t2),
            ("S1", None, 8.0, 9.0, 9.0, 9.0, t2),
            (None, None, 1.0, 1.0, 1.0, 1.0, t1),
            (None, None, None, 1.0, 1.0, 1.0, t1),
            ("a", None, 1.0, 1.0, 1.0, 1.0, t1),
            ("A", None, 1.0, 1.0, 1.0, 1.0, t1),
            (" A", None, 1.0, 1.0, 1.0, 1.0, t1),
        ]
    )
    out = newest_station_days(rows)
    got = sorted(((r.station_id or ""), r.min_temp) for r in out.collect())
    assert got == [("", 1.0), (" A", 1.0), ("A", 1.0), ("S1", 9.0), ("a", 1.0)]
    again = newest_station_days(out)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, out.collect()))


def test_shift_is_exact_in_any_session_zone(spark):
    df = spark.createDataFrame([(ts(2025, 6, 8, 2, 0),), (ts(2025, 3, 9, 6, 30),)], "t timestamp")
    out = df.select(
        F.unix_micros(shift("t", -330)).alias("earlier"), F.unix_micros(shift("t", 330)).alias("later")
    ).collect()
    assert out[0].earlier == to_micros(ts(2025, 6, 7, 20, 30))
    assert out[1].later - out[1].earlier == 11 * 3600 * 1_000_000


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2025-06-08T10:00:00Z", ts(2025, 6, 8, 10)),
        ("2025-06-08T10:00:00.000000Z", ts(2025, 6, 8, 10)),
        ("2025-06-08T10:00:00.5Z", ts(2025, 6, 8, 10, 0, 0, 500000)),
        ("2025-06-08T15:30:00+05:30", ts(2025, 6, 8, 10)),
        ("2025-06-08T10:00:00", None),
        ("junk", None),
        ("yesterday", None),
        (None, None),
    ],
)
def test_event_time_parsing(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    got = df.select(F.unix_micros(parse_iso_instant("s"))).first()[0]
    assert got == micros(expected)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2025-06-08 15:30:00+05:30", ts(2025, 6, 8, 10)),
        ("2025-06-08T10:00:00Z", ts(2025, 6, 8, 10)),
        ("2025-06-08 10:00:00+00:00", ts(2025, 6, 8, 10)),
        ("2025-06-08 10:00:00", None),
        ("2025-14-08 25:61:00+05:30", None),
        ("", None),
        (None, None),
    ],
)
def test_sensor_time_parsing(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(F.unix_micros(parse_offset_timestamp("s"))).first()[0] == micros(expected)


@pytest.mark.parametrize(
    "text,expected",
    [(" 23.4 ", 23.4), ("-5.00", -5.0), ("999.9", 999.9), ("23,4", None), ("NaN", None),
     ("n/a", None), ("", None), (None, None), ("+7", 7.0)],
)
def test_measure_parsing(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_measure("s")).first()[0] == expected


def test_sensor_lines_skip_other_files_and_repeated_headers(spark):
    header = ("Sensor_id", "location", "timestamp", "temp_celsius", "humidity_percent", "rain_mm")
    lines = spark.createDataFrame(
        [
            ("a.csv", 2, "Sensor_1", "Tóvn", "2025-06-08 15:30:00+05:30", "20.5", "50", "300"),
            ("a.csv", 3, *header),
            ("a.csv", 4, "", "", "", "", "", ""),
            ("b.CSV", 1, "Sensor_2", "X", "2025-06-08 15:30:00+05:30", "1", "2", "3"),
            ("c.txt", 1, "free text", None, None, None, None, None),
        ],
        SENSOR_LINE,
    )
    out = type_sensor_lines(lines).orderBy("line_no").collect()
    assert [(r.file_name, r.line_no) for r in out] == [("a.csv", 2), ("a.csv", 4)]
    assert out[0].location == "Tóvn" and out[0].temp_celsius == 20.5
    assert out[1].Sensor_id is None and out[1].location is None and out[1].timestamp is None


def _responses(spark, rows):
    return spark.createDataFrame(rows, API_RESPONSE)


@pytest.mark.parametrize(
    "value,city,humidity,temperature",
    [
        (b'{"city": "A", "humidity": 62, "temperature": 300}', "A", 62, 300.0),
        (b'{"city": "A", "humidity": 62.5}', "A", None, None),
        (b'{"city": "A", "humidity": 62.0}', "A", None, None),
        (b'{"city": "A", "humidity": "62"}', "A", None, None),
        (b'{"City": "A", "extra": 1, "temperature": 300.5}', None, None, 300.5),
        (b'{"city": "A"', None, None, None),
        (b"", None, None, None),
        (None, None, None, None),
        (b"{}", None, None, None),
        (b'[{"city": "A"}]', None, None, None),
        (b"\xff\xfelocation", None, None, None),
        (b'{"city": "A", "temperature": "NaN"}', "A", None, None),
        (b'{"city": "A", "temperature": "300"}', "A", None, None),
    ],
)
def test_decoding_is_tolerant_per_field(spark, value, city, humidity, temperature):
    df = spark.createDataFrame([(value,)], "value binary")
    r = df.select(decode_observation("value").alias("o")).select("o.*").first()
    assert (r.city, r.humidity, r.temperature) == (city, humidity, temperature)


def test_merge_keeps_one_newest_row_per_key_and_is_idempotent(spark, stations):
    from monsoon.operators.reconcile import merge_newest

    t1, t2 = ts(2025, 6, 10), ts(2025, 6, 20)
    target = stations(
        [
            ("S1", None, 1.0, 2.0, 3.0, 4.0, t1),
            ("S1", None, 1.0, 2.0, 3.0, 4.0, t1),
            ("S2", None, 5.0, 6.0, 7.0, 8.0, None),
            ("S3", None, 5.0, 6.0, 7.0, 8.0, t1),
        ]
    )
    increment = stations([("S1", None, 9.0, 9.0, 9.0, 9.0, t2), ("S2", None, 0.0, 0.0, 0.0, 0.0, t1)])
    merged = merge_newest(target, increment)
    got = sorted((r.station_id, r.min_temp) for r in merged.collect())
    assert got == [("S1", 9.0), ("S2", 0.0), ("S3", 5.0)]
    again = merge_newest(merged, increment, target_keys_unique=True)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, merged.collect()))


@pytest.mark.parametrize(
    "value,text",
    [(303.15, "303.15"), (300.0, "300.0"), (0.0, "0.0"), (0.0001, "0.0001"), (1.5e-05, "0.000015"),
     (12345678.5, "12345678.5"), (10000000.0, "10000000.0"), (-2.5e-4, "-0.00025"), (None, None)],
)
def test_numbers_render_as_plain_shortest_decimals(spark, value, text):
    from monsoon.operators.observations import number_text

    df = spark.createDataFrame([(value,)], "x double")
    assert df.select(number_text(F.col("x"))).first()[0] == text


@pytest.mark.parametrize(
    "value,text",
    [(1e21, "1000000000000000000000.0"), (1e-20, "0." + "0" * 19 + "1"), (-1.25e8, "-125000000.0"),
     (12345678.5, "12345678.5"), (-1.5e-4, "-0.00015"), (0.0, "0.0")],
)
def test_labels_of_very_large_and_small_numbers(spark, value, text):
    row = spark.createDataFrame([(value,)], "x double").select(number_text(F.col("x"))).first()
    assert row[0] == text and float(row[0]) == value


# Messages made up for the test, each broken in one way.
@pytest.mark.parametrize(
    "value,is_object,city,humidity",
    [
        (b'{"city":"A","humidity":62}', True, "A", 62),
        (b' {"city":"A","humidity":"62"} ', True, "A", None),
        (b'{"city":5,"humidity":62}', True, None, 62),
        (b'{"city":{"a":1},"humidity":62}', True, None, 62),
        (b'{"city":null,"humidity":62.5}', True, None, None),
        (b'{"city":"A"} x', False, None, None),
        (b'{"city":"A"}]', False, None, None),
        (b'{"city":"A"},{"city":"B"}', False, None, None),
        (b'{"city":"\xff","humidity":62}', False, None, None),
        (b'[{"city":"A"}]', False, None, None),
        (b"{}", True, None, None),
        (b"", False, None, None),
        (b"null", False, None, None),
        (None, False, None, None),
    ],
)
def test_only_whole_objects_and_fitting_kinds_decode(spark, value, is_object, city, humidity):
    from monsoon.functions.codec import decode_observation, is_json_object

    rows = spark.createDataFrame([(value,)], "value binary")
    got = rows.select(is_json_object("value").alias("o"), decode_observation("value").alias("v")).select("o", "v.*").first()
    assert (got.o, got.city, got.humidity) == (is_object, city, humidity)


def test_object_store_addresses_are_understood():
    from monsoon.storage import object_store_uri

    assert object_store_uri("s3a://bucket/landing") == "s3://bucket/landing"
    assert object_store_uri("file:///landing") == "file:///landing"
