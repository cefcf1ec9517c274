"""Streaming jobs give, once everything is processed, the batch results."""

from __future__ import annotations
from support import multiset_diff, spark_rows

from monsoon.functions.codec import decode_observation
from monsoon.plans import messages


def assert_same_rows(a, b):
    only_a, only_b = multiset_diff(spark_rows(a), spark_rows(b))
    assert not only_a and not only_b, (list(only_a.elements())[:3], list(only_b.elements())[:3])


def _messages(spark, rows):
    schema = (
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int"
    )
    return spark.createDataFrame(rows, schema)


def test_decode_undoes_encode(spark, sf001):
    decoded = messages.decoded_messages(spark, sf001)
    encoded = messages.encoded_messages(spark, sf001)
    round_trip = encoded.select(decode_observation("encoded").alias("o")).select("o.*")
    assert_same_rows(round_trip, decoded)


def _land_made_up_files(folder, lines):
    """Made-up sensor files, ``lines`` giving each one's number of readings."""
    import os

    os.makedirs(folder)
    for name, n in lines.items():
        with open(f"{folder}/{name}", "w") as f:
            f.write("Sensor_id,location,timestamp,temp_celsius,humidity_percent,rain_mm\n")
            f.writelines(f"Sensor_1,Place {i},2025-06-16 10:00:00+05:30,20.5,50.0,0.0\n" for i in range(n))
    return sorted((name, i + 2, f"Place {i}") for name, n in lines.items() for i in range(n))


def _stored_places(spark, store):
    from monsoon.streaming.landing import read_store

    return sorted((r.file_name, r.line_no, r.location) for r in read_store(spark, store).collect())


def test_landed_files_read_as_several_splits_keep_their_line_numbers(spark):
    from monsoon.session import run_dir
    from monsoon.streaming.landing import ingest_landed_files

    base = run_dir(spark, "test_large_files")
    lines = {"a.csv": 12000, "b.csv": 2, "c.csv": 9000, "d.csv": 11000}
    expected = _land_made_up_files(f"{base}/landing", lines)
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "65536")
    try:
        ingest_landed_files(spark, f"{base}/landing", f"{base}/store", f"{base}/cp")
    finally:
        spark.conf.set(setting, before)
    assert _stored_places(spark, f"{base}/store") == expected
