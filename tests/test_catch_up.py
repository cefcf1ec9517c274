"""Loads that are safe to repeat. Station rows and landed lines are made up for the tests."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pytest

from monsoon.operators import ledger
from monsoon.plans import catch_up
from monsoon.schemas import STATION, TRACKER
from monsoon.session import run_dir
from monsoon.sinks.tables import TableSink, file_sink, load_partitions

UTC = timezone.utc
HEADER = "Sensor_id,location,timestamp,temp_celsius,humidity_percent,rain_mm\n"


def line(n):
    return f"Sensor_{n},Pune,2025-06-16 10:00:00+05:30,20.0,50.0,300.0\n"


def test_growing_files_are_taken_line_by_line(spark, monkeypatch):
    base = run_dir(spark, "test_growing")
    os.makedirs(f"{base}/landing")
    target = load_partitions("final_sensor", f"{base}/final_sensor")

    def grow(name, text):
        with open(f"{base}/landing/{name}", "a") as f:
            f.write(text)

    def load():
        return catch_up.load_new_lines(spark, f"{base}/landing", f"{base}/ledger", [target])

    def taken():
        return sorted((int(r.load), r.file_name, r.line_no, r.Sensor_id) for r in target.read(spark).collect())

    grow("a b.csv", HEADER + line(1) + line(1))
    grow("plain.csv", line(2))
    grow("notes.txt", "no reading\n")
    assert load() == 1
    first = [(1, "a b.csv", 2, "Sensor_1"), (1, "a b.csv", 3, "Sensor_1"), (1, "plain.csv", 1, "Sensor_2")]
    assert taken() == first

    grow("a b.csv", HEADER + line(3))
    grow("new.csv", HEADER)
    with monkeypatch.context() as m:
        m.setattr(catch_up, "note_load", lambda *a: (_ for _ in ()).throw(OSError("lost before the ledger")))
        with pytest.raises(OSError):
            load()
    grow("new.csv", line(4))
    assert load() == 2
    second = first + [(2, "a b.csv", 5, "Sensor_3"), (2, "new.csv", 2, "Sensor_4")]
    assert taken() == second
    assert load() == 3
    assert taken() == second
    assert {r.file_name: r.lines for r in ledger.read_ledger(spark, f"{base}/ledger").collect()} == {
        "a b.csv": 5,
        "plain.csv": 1,
        "new.csv": 2,
    }


class LostOnce(TableSink):
    """Fails on the second load it is given, as an unreachable warehouse would."""

    loads: list = []

    def append_load(self, df, load):
        self.loads.append(load)
        if len(self.loads) == 2:
            raise OSError("unreachable")
        load_partitions(self.name, self.path).append_load(df, load)


def test_replay_goes_on_where_it_stopped(spark):
    base = run_dir(spark, "test_replay")
    midnight = datetime(2025, 6, 17, tzinfo=UTC)

    def row(station, time, value=1.0):
        return station, None, value, 2.0, 50.0, 1.0, time

    source = spark.createDataFrame(
        [
            row("before", midnight - timedelta(hours=6)),
            row("a", midnight - timedelta(hours=5)),
            row("a", midnight, 3.0),
            row("a", midnight + timedelta(seconds=1)),
            row("b", midnight + timedelta(days=2, hours=3)),
            row("too new", midnight + timedelta(days=3, seconds=5)),
            row("no time", None),
        ],
        STATION,
    )
    tracker = file_sink("load_tracker", f"{base}/tracker")
    tracker.append(spark.createDataFrame([(midnight - timedelta(hours=6),), (None,)], TRACKER))
    targets = [
        load_partitions("final_station", f"{base}/final_station"),
        LostOnce("weather_station_data", path=f"{base}/weather_station_data"),
    ]
    now = midnight + timedelta(days=4, minutes=30)
    with pytest.raises(OSError):
        catch_up.catch_up(spark, source, tracker, targets, now)
    assert catch_up.catch_up(spark, source, tracker, targets, now) == 2
    assert catch_up.catch_up(spark, source, tracker, targets, now) == 0
    want = [("a", 1.0, "2025-06-18"), ("a", 3.0, "2025-06-17"), ("b", 1.0, "2025-06-20")]
    for name in ("final_station", "weather_station_data"):
        rows = load_partitions(name, f"{base}/{name}").read(spark).collect()
        assert sorted((r.station_id, r.min_temp, str(r.load)) for r in rows) == want
    assert catch_up.catch_up(spark, source, tracker, targets, now + timedelta(hours=1)) == 1
