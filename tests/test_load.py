"""The incremental load: one snapshot, append once, advance last, archive what was loaded.

Station rows and landed files here are made up for the tests.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from monsoon.plans.load import archive_outcome, incremental_load
from monsoon.schemas import STATION, TRACKER
from monsoon.session import run_dir
from monsoon.sinks.tables import TableSink, file_sink, load_partitions

UTC = timezone.utc
HEADER = "Sensor_id,location,timestamp,temp_celsius,humidity_percent,rain_mm\n"


def remove_landed(uri: str) -> None:
    """Delete a file of the landing folder this test created."""
    os.remove(uri)


class Unreachable(TableSink):
    def append_load(self, df, load):
        raise OSError(f"{self.name} is unreachable")


@pytest.fixture
def setup(spark):
    base = run_dir(spark, "test_load")
    w = datetime(2025, 6, 16, tzinfo=UTC)
    station = spark.createDataFrame(
        [
            ("S1", None, 1.0, 2.0, 50.0, 1.0, w),
            ("S1", None, 1.0, 2.0, 50.0, 1.0, w + timedelta(seconds=5)),
            ("S1", None, 3.0, 4.0, 50.0, 1.0, w + timedelta(seconds=9)),
            ("S2", None, 1.0, 2.0, 50.0, 1.0, w + timedelta(seconds=7)),
            ("S3", None, 1.0, 2.0, 50.0, 1.0, None),
        ],
        STATION,
    )
    spark.createDataFrame([(w,), (None,)], TRACKER).write.parquet(f"{base}/tracker")
    landing = f"{base}/landing"
    os.makedirs(landing)
    with open(f"{landing}/a.csv", "w") as f:
        f.write(HEADER + "Sensor_1,Pune,2025-06-16 10:00:00+05:30,20.0,50.0,300.0\n")
        f.write("Sensor_2,Pune,2025-06-16 10:01:00+05:30,21.0,51.0,301.0\n")
    with open(f"{landing}/b.csv", "w") as f:
        f.write("Sensor_3,Goa,2025-06-16T05:00:00Z,22.0,52.0,302.0\n")
    with open(f"{landing}/notes.txt", "w") as f:
        f.write("not a reading\n")
    sinks = dict(
        tracker=file_sink("load_tracker", f"{base}/tracker"),
        station_sinks=[
            load_partitions("final_station", f"{base}/final_station"),
            load_partitions("weather_station_data", f"{base}/weather_station_data"),
        ],
        sensor_sinks=[
            load_partitions("final_sensor", f"{base}/final_sensor"),
            load_partitions("sensor_data", f"{base}/sensor_data"),
        ],
    )
    return base, station, landing, sinks


def _run(spark, base, station, landing, sinks, run="run-1", remove=remove_landed, **overrides):
    args = dict(sinks)
    args.update(overrides)
    written = incremental_load(
        spark,
        station,
        args["tracker"],
        args["station_sinks"],
        args["sensor_sinks"],
        run_dir=f"{base}/{run}",
        landing_dir=landing,
        archive_dir=f"{base}/archive",
        run_time=datetime.now(UTC) + timedelta(seconds=1),
        remove_archived=remove,
    )
    return {r.destination: r.rows_written for r in written.collect()}


def test_load_writes_every_destination_once_then_advances_and_archives(spark, setup):
    base, station, landing, sinks = setup
    got = _run(spark, base, station, landing, sinks)
    assert got == {
        "final_station": 2,
        "weather_station_data": 2,
        "final_sensor": 3,
        "sensor_data": 3,
        "load_tracker": 1,
    }
    marks = spark.read.parquet(f"{base}/tracker").select(F.unix_micros("last_loaded_time")).collect()
    assert max(m[0] for m in marks if m[0] is not None) == int(
        datetime(2025, 6, 16, 0, 0, 9, tzinfo=UTC).timestamp() * 1_000_000
    )
    assert sorted(os.listdir(landing)) == ["notes.txt"]
    report = archive_outcome(spark, f"{base}/run-1").collect()
    assert sorted((r.file_name, r.status) for r in report) == [("a.csv", "archived"), ("b.csv", "archived")]
    picked = spark.read.parquet(f"{base}/final_station").where("station_id = 'S1'").first()
    assert picked.min_temp == 3.0

    again = _run(spark, base, station, landing, sinks, run="run-2")
    assert set(again.values()) == {0}


def test_failed_destination_blocks_advance_and_retry_skips_finished_ones(spark, setup):
    base, station, landing, sinks = setup
    broken = [sinks["station_sinks"][0], Unreachable("weather_station_data", "parquet", "unused")]
    with pytest.raises(OSError):
        _run(spark, base, station, landing, sinks, station_sinks=broken)
    assert spark.read.parquet(f"{base}/tracker").count() == 2
    assert sorted(os.listdir(landing)) == ["a.csv", "b.csv", "notes.txt"]

    got = _run(spark, base, station, landing, sinks)
    assert got["final_station"] == 2 and got["weather_station_data"] == 2
    assert spark.read.parquet(f"{base}/final_station").count() == 2
    assert spark.read.parquet(f"{base}/weather_station_data").count() == 2
    assert spark.read.parquet(f"{base}/tracker").count() == 3


def test_rows_arriving_after_the_snapshot_wait_for_the_next_load(spark, setup):
    base, station, landing, sinks = setup
    _run(spark, base, station, landing, sinks)
    late = station.union(
        spark.createDataFrame(
            [("S9", None, 1.0, 2.0, 50.0, 1.0, datetime(2025, 6, 16, 0, 0, 8, tzinfo=UTC))], STATION
        )
    )
    again = _run(spark, base, late, landing, sinks, run="run-1")
    assert again["final_station"] == 2
    assert spark.read.parquet(f"{base}/final_station").where("station_id = 'S9'").count() == 0


def test_archive_keeps_a_file_whose_copy_fails_and_moves_the_rest(spark):
    """Made-up landed files; one archive key is blocked by a folder so its copy fails."""
    from monsoon.operators.archive import archive_files

    base = run_dir(spark, "test_archive")
    landing, archive = f"{base}/landing", f"{base}/archive"
    os.makedirs(landing)
    for name in ("a.csv", "b.csv", "c.csv", "d.CSV", "e.txt"):
        with open(f"{landing}/{name}", "w") as f:
            f.write(HEADER + f"{name}\n")
    run_time = datetime(2025, 7, 1, tzinfo=UTC)
    os.makedirs(f"{archive}/sensor_backup/20250701_000000_b.csv")
    files = spark.createDataFrame([(n,) for n in sorted(os.listdir(landing))], "file_name string")
    out = {r.file_name: r for r in archive_files(files, landing, archive, run_time, remove_original=remove_landed).collect()}
    assert set(out) == {"a.csv", "b.csv", "c.csv"}
    assert out["a.csv"].status == "archived" and out["b.csv"].status == "failed"
    assert out["a.csv"].archive_key == "sensor_backup/20250701_000000_a.csv"
    assert sorted(os.listdir(landing)) == ["b.csv", "d.CSV", "e.txt"]
    with open(f"{archive}/sensor_backup/20250701_000000_c.csv") as f:
        assert f.read() == HEADER + "c.csv\n"

    still = spark.createDataFrame([(n,) for n in sorted(os.listdir(landing))], "file_name string")
    kept = archive_files(still, landing, f"{base}/archive-2", run_time).collect()
    assert [(r.file_name, r.status) for r in kept] == [("b.csv", "copied")]
    assert sorted(os.listdir(landing)) == ["b.csv", "d.CSV", "e.txt"]


def test_checked_rows_are_routed_once_to_destination_and_quarantine(spark, sf001):
    from monsoon.operators.quality import validate_station_days
    from monsoon.plans.quality import route_checked
    from monsoon.plans.station import station_source

    base = run_dir(spark, "test_route")
    checked = validate_station_days(station_source(spark, sf001))
    good, bad = route_checked(
        spark, checked, file_sink("final_station", f"{base}/good"), file_sink("quarantine", f"{base}/bad"), base
    )
    assert good == checked.where("valid").count() and bad == checked.where("NOT valid").count()
    assert spark.read.parquet(f"{base}/good").columns == station_source(spark, sf001).columns
    assert spark.read.parquet(f"{base}/bad").where("reason IS NULL").count() == 0


def test_load_history_reports_each_run_from_its_markers(spark, setup):
    from monsoon.plans.load import load_history

    base, station, landing, sinks = setup
    broken = [sinks["station_sinks"][0], Unreachable("weather_station_data", "parquet", "unused")]
    with pytest.raises(OSError):
        _run(spark, base, station, landing, sinks, run="runs/a", station_sinks=broken)
    history = {r.run: r for r in load_history(spark, f"{base}/runs").collect()}
    assert set(history) == {"a"}
    failed = history["a"]
    assert failed.destinations == {"final_station": 2}
    assert failed.watermark_advanced is None and failed.archived is False
    _run(spark, base, station, landing, sinks, run="runs/a")
    done_run = load_history(spark, f"{base}/runs").first()
    assert done_run.destinations == {
        "final_station": 2, "weather_station_data": 2, "final_sensor": 3, "sensor_data": 3,
    }
    assert done_run.watermark_advanced is True and done_run.archived is True
    assert done_run.station_rows == 2 and done_run.sensor_rows == 3 and done_run.files == 2


def test_kept_originals_are_loaded_once_and_grown_ones_go_on(spark, setup):
    base, station, landing, sinks = setup
    assert _run(spark, base, station, landing, sinks, remove=None)["final_sensor"] == 3
    assert set(_run(spark, base, station, landing, sinks, run="run-2", remove=None).values()) == {0}
    assert len(os.listdir(f"{base}/archive/sensor_backup")) == 2
    with open(f"{landing}/b.csv", "a") as f:
        f.write("Sensor_4,Goa,2025-06-16T05:01:00Z,22.0,52.0,302.0\n")
    assert _run(spark, base, station, landing, sinks, run="run-3", remove=None)["final_sensor"] == 1
    ids = [r.Sensor_id for r in sinks["sensor_sinks"][0].read(spark).collect()]
    assert sorted(ids) == ["Sensor_1", "Sensor_2", "Sensor_3", "Sensor_4"]


def test_a_name_used_again_after_its_file_was_removed_is_loaded_anew(spark, setup):
    base, station, landing, sinks = setup
    _run(spark, base, station, landing, sinks)
    with open(f"{landing}/b.csv", "w") as f:
        f.write(HEADER + "Sensor_9,Goa,2025-06-17T05:00:00Z,22.0,52.0,302.0\n")
    assert _run(spark, base, station, landing, sinks, run="run-2")["final_sensor"] == 1
    assert os.listdir(landing) == ["notes.txt"]


def test_a_file_that_grew_since_it_was_listed_is_not_removed(spark):
    from monsoon.operators.archive import archive_files

    base = run_dir(spark, "test_grown")
    os.makedirs(f"{base}/landing")
    for name, text in (("a.csv", "1\n"), ("b.csv", "1\n2\n")):
        with open(f"{base}/landing/{name}", "w") as f:
            f.write(text)
    files = spark.createDataFrame([("a.csv", 2), ("b.csv", 2)], "file_name string, loaded_bytes long")
    out = archive_files(files, f"{base}/landing", f"{base}/archive", datetime(2025, 7, 1), remove_original=remove_landed)
    assert {r.file_name: r.status for r in out.collect()} == {"a.csv": "archived", "b.csv": "failed"}
    assert os.listdir(f"{base}/landing") == ["b.csv"]
    assert len(os.listdir(f"{base}/archive/sensor_backup")) == 1


def test_crash_between_append_and_marker_repeats_no_row(spark, setup, monkeypatch):
    from monsoon.plans import load

    base, station, landing, sinks = setup
    keep = load.mark_done

    def crash(run, step, **payload):
        if step == "sink-final_sensor":
            raise OSError("lost before the marker")
        keep(run, step, **payload)

    monkeypatch.setattr(load, "mark_done", crash)
    with pytest.raises(OSError):
        _run(spark, base, station, landing, sinks)
    monkeypatch.setattr(load, "mark_done", keep)
    _run(spark, base, station, landing, sinks)
    for sink in sinks["station_sinks"] + sinks["sensor_sinks"]:
        assert sink.read(spark).count() == (2 if "station" in sink.name else 3)
