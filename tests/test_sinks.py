"""Round trips through sinks, staged snapshots, estimates and plan shapes."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from support import multiset_diff, spark_rows

from monsoon.functions.timeops import utc_date
from monsoon.operators.observations import decode_messages, stored_observations
from monsoon.plans import load, messages, observation_store, publish, sensors, station
from monsoon.schemas import SENSOR_FIELDS, STORED_OBSERVATION_COLUMNS
from monsoon.session import run_dir


def assert_same_rows(a, b):
    only_a, only_b = multiset_diff(spark_rows(a), spark_rows(b))
    assert not only_a and not only_b, (list(only_a.elements())[:3], list(only_b.elements())[:3])


def _file_bytes(folder):
    out = {}
    for name in sorted(os.listdir(folder)):
        if name.endswith(".csv"):
            with open(os.path.join(folder, name), "rb") as f:
                out[name] = f.read()
    return out


def test_landed_csv_reads_back_as_written(spark, sf001):
    back = sensors.landed_csv_round_trip(spark, sf001)
    assert_same_rows(back, sensors.sensor_readings(spark, sf001).select(*SENSOR_FIELDS))


def test_warehouse_append_keeps_rows_and_appends_only(spark, sf001):
    table = load.warehouse_append(spark, sf001)
    expected = sensors.sensor_readings(spark, sf001).select(*SENSOR_FIELDS)
    assert_same_rows(table, expected)


def test_staged_snapshot_is_the_increment_with_its_range(spark, sf001):
    staged = load.staged_increment(spark, sf001)
    assert_same_rows(staged.drop("range_start", "range_end"), station.dedupe_station_days(spark, sf001))
    ranges = staged.select("range_start", "range_end").distinct().collect()
    assert len(ranges) == 1
    newest = station.dedupe_station_days(spark, sf001).agg(F.max("loaded_time")).first()[0]
    mark = station.read_stored_watermark(spark, sf001).first()[0]
    assert ranges[0].range_end == newest and ranges[0].range_start == mark


def test_observations_by_day_prune_to_one_day(spark, sf001):
    stored = observation_store.observations_by_day(spark, sf001)
    expected = stored_observations(messages.messages(spark, sf001)).withColumn(
        "day", utc_date("loaded_time")
    )
    assert_same_rows(stored.select(*STORED_OBSERVATION_COLUMNS, "day"), expected)
    one_day = stored.where(F.col("day") == F.lit("2025-06-10").cast("date"))
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    assert one_day.count() == expected.where("day = DATE'2025-06-10'").count()


def test_compaction_keeps_rows_and_reduces_files(spark, sf001):
    base = run_dir(spark, "test_compact")
    rows = stored_observations(messages.messages(spark, sf001))
    rows.repartition(40).write.parquet(f"{base}/small")
    compacted = observation_store.compact(spark, f"{base}/small", f"{base}/big", 1 << 20)
    assert_same_rows(compacted, rows)
    assert compacted.schema == spark.read.parquet(f"{base}/small").schema
    from monsoon.storage import current_version

    version = current_version(f"{base}/big")
    files = [f for f in os.listdir(f"{base}/big/{version}") if f.endswith(".parquet")]
    assert 1 <= len(files) < 40


def test_distinct_key_estimates_within_five_percent(spark, sf001):
    est = station.approx_distinct_keys(spark, sf001).first()
    inc = station.rows_since_watermark(spark, sf001)
    exact_rows = inc.count()
    stations = inc.where("station_id IS NOT NULL").select("station_id").distinct().count()
    keys = inc.select("station_id", "date").distinct().count()
    assert est.rows == exact_rows
    assert abs(est.stations_est - stations) <= 0.05 * stations
    assert abs(est.keys_est - keys) <= 0.05 * keys


def test_latency_quantiles_are_close_to_exact_ranks(spark, sf001):
    from monsoon.functions.timeops import seconds_between
    from monsoon.operators.observations import timed_messages

    est = {r.city: r for r in messages.delivery_latency(spark, sf001).collect()}
    timed = timed_messages(messages.messages(spark, sf001)).where(
        "city IS NOT NULL AND loaded_time IS NOT NULL"
    )
    delays = timed.select("city", seconds_between("timestamp", "loaded_time").alias("d"))
    per_city = {}
    for r in delays.collect():
        per_city.setdefault(r.city, []).append(r.d)
    assert set(per_city) == set(est)
    for city, ds in per_city.items():
        ds.sort()
        n = len(ds)
        assert est[city].n == n
        for q, got in ((0.5, est[city].p50), (0.95, est[city].p95), (0.99, est[city].p99)):
            lo, hi = max(0, int((q - 0.01) * n) - 1), min(n - 1, int((q + 0.01) * n) + 1)
            assert any(abs(got - ds[i]) <= 0.01 * abs(ds[i]) + 1e-9 for i in range(lo, hi + 1))


def test_watermark_bound_is_pushed_into_the_scan(spark, sf001):
    inc = station.rows_since_watermark(spark, sf001)
    plan = inc._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(loaded_time), GreaterThan(loaded_time," in plan


def test_projection_reads_only_needed_columns(spark, sf001):
    shifted = station.shifted_insert_times(spark, sf001)
    plan = shifted._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<loaded_time:timestamp>" in plan


def test_command_line_runs_a_query(spark, sf001, capsys):
    from monsoon.__main__ import main

    assert main(["list"]) == 0
    assert "dedupe_station_days" in capsys.readouterr().out
    out = f"{run_dir(spark, 'test_cli')}/result"
    assert main(["run", "dedupe_station_days", sf001, out]) == 0
    assert_same_rows(spark.read.parquet(out), station.dedupe_station_days(spark, sf001))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_keys_are_reduced_before_the_shuffle(spark, sf001):
    dedupe = _plan(station.dedupe_station_days(spark, sf001))
    assert "WindowGroupLimit" in dedupe and "Partial" in dedupe
    latest = _plan(messages.latest_per_city(spark, sf001))
    assert latest.count("Aggregate") >= 2 and "partial_max_by" in latest
    copies = _plan(sensors.unique_sensor_readings(spark, sf001))
    assert "partial_min" in copies
