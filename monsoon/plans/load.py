"""The incremental batch load: station days and landed sensor files.

One run proceeds in steps, each recorded by a completion marker in the run
folder, so a failed run can be resumed with the same run folder:

1. Stage one snapshot. The station increment is fixed to the range
   ``(W, N]``, W the stored watermark and N the newest insert time read, then
   deduplicated and written as Parquet with the range on every row. The
   landing folder is listed once (the manifest, files modified at or before
   the cutoff), and those files' lines that no earlier load took are staged
   too. Rows, lines or files that arrive later belong to the next run.
2. Append the staged rows to every destination: one with a marker is skipped
   on retry, and a table partitioned by load replaces what a crashed append of
   the same load left.
3. Only after all destinations are written, append N to the tracker (when
   the increment was not empty), and note in the ledger how far each file is
   loaded.
4. Archive exactly the manifest's files that did not grow since.

Every count and sink reads the staged Parquet, never the live source, so they
all see identical rows; the staged tables also cut the lineage back to the
source scans.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.functions.timeops import instant_literal, to_micros
from monsoon.operators import watermark
from monsoon.operators.archive import archive_files
from monsoon.operators.dedupe import newest_station_days
from monsoon.operators.ledger import (
    lines_taken,
    next_load,
    note_load,
    read_ledger,
    waiting_files,
)
from monsoon.operators.reconcile import merge_newest
from monsoon.operators.sensors import type_sensor_lines
from monsoon.plans.sensors import SENSOR_READINGS_SQL, sensor_readings
from monsoon.plans.station import DEDUPE_STATION_DAYS_SQL, station_source
from monsoon.schemas import SENSOR_FIELDS, STATION, STATION_COLUMNS, TRACKER
from monsoon.session import run_dir
from monsoon.sinks.tables import TableSink
from monsoon.sources.landing import list_landing_files, parse_lines, read_text_lines
from monsoon.sources.tables import TRACKER as TRACKER_TABLE
from monsoon.sources.tables import read_table
from monsoon.storage import (
    completed,
    done,
    filesystem,
    mark_done,
    publish_version,
    read_current,
)

TRACKER_DESTINATION = "load_tracker"


@dataclass(frozen=True)
class Snapshot:
    """Where a run's staged rows live, and the range they cover."""

    folder: str
    range_start: int | None
    range_end: int | None
    station_rows: int
    sensor_rows: int
    files: int
    ledger_load: int | None = None

    @property
    def name(self) -> str:
        """The load's name in tables that are partitioned by load."""
        return self.folder.rsplit("-", 1)[-1]

    def station(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/station")

    def sensor(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/sensor")

    def manifest(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/manifest")


def newest_insert_micros(increment: DataFrame) -> int | None:
    row = increment.agg(F.unix_micros(F.max("loaded_time")).alias("n")).first()
    return None if row is None else row["n"]


def stage_station_increment(
    spark: SparkSession,
    source: DataFrame,
    tracker: DataFrame,
    folder: str,
    until: int | None = None,
) -> tuple[int | None, int | None, int]:
    """Stage the deduplicated increment ``(W, N]`` at ``folder``; returns ``(W, N, rows)``.

    Rows inserted after ``until`` (microseconds since the epoch) wait for the next load.
    """
    start = watermark.watermark_micros(tracker)
    if until is not None:
        source = source.where(F.col("loaded_time") <= instant_literal(until))
    end = newest_insert_micros(watermark.newer_than(source, start))
    rows = newest_station_days(watermark.within_range(source, start, end)).select(
        *STATION_COLUMNS,
        instant_literal(start).alias("range_start"),
        instant_literal(end).alias("range_end"),
    )
    rows.write.parquet(folder)
    return start, end, spark.read.parquet(folder).count()


def stage_landing(
    spark: SparkSession, landing_dir: str, folder: str, cutoff_micros: int, ledger_dir: str
) -> tuple[int, int]:
    """Stage the waiting '.csv' files, their new lines, and those lines' typed readings.

    A line counts as new if its number is above what the ledger notes for its
    file. The lines are staged as read, so that the readings and the ledger
    entries come from the same lines however the files grow meanwhile.
    """
    ledger = read_ledger(spark, ledger_dir)
    listed = list_landing_files(spark, landing_dir).where(
        F.col("modified_at") <= instant_literal(cutoff_micros)
    )
    waiting_files(listed, ledger).write.parquet(f"{folder}/manifest")
    manifest = spark.read.parquet(f"{folder}/manifest")
    new = read_text_lines(spark, landing_dir, taken=ledger).join(
        manifest.select("file_name"), "file_name", "left_semi"
    )
    new.write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")
    type_sensor_lines(parse_lines(lines)).write.parquet(f"{folder}/sensor")
    lines_taken(lines, ledger).join(manifest.select("file_name", "n_bytes"), "file_name").write.parquet(
        f"{folder}/taken"
    )
    return manifest.count(), spark.read.parquet(f"{folder}/sensor").count()


def stage_snapshot(
    spark: SparkSession,
    station_source: DataFrame,
    tracker: DataFrame,
    landing_dir: str | None,
    run_dir: str,
    cutoff: datetime,
    ledger_dir: str | None = None,
    until: datetime | None = None,
) -> Snapshot:
    """Stage the run's snapshot once; a resumed run finds and reuses it.

    Each attempt stages into its own fresh folder, and the completion marker
    names the folder that finished, so an interrupted attempt's files are
    never read and never need to be removed.
    """
    info = done(run_dir, "snapshot")
    if info is None:
        folder = f"{run_dir}/snapshot-{uuid.uuid4().hex}"
        start, end, station_rows = stage_station_increment(
            spark, station_source, tracker, f"{folder}/station", to_micros(until)
        )
        files, sensor_rows, ledger_load = 0, 0, None
        if landing_dir is not None:
            ledger_load = next_load(spark, ledger_dir)
            files, sensor_rows = stage_landing(spark, landing_dir, folder, to_micros(cutoff), ledger_dir)
        info = dict(
            folder=folder,
            range_start=start,
            range_end=end,
            station_rows=station_rows,
            sensor_rows=sensor_rows,
            files=files,
            ledger_load=ledger_load,
        )
        mark_done(run_dir, "snapshot", **info)
    return Snapshot(**info)


def _append_once(run_dir: str, sink: TableSink, rows: DataFrame, count: int, load: str) -> int:
    marker = done(run_dir, f"sink-{sink.name}")
    if marker is not None:
        return marker["rows"]
    sink.append_load(rows, load)
    mark_done(run_dir, f"sink-{sink.name}", name=sink.name, rows=count)
    return count


def incremental_load(
    spark: SparkSession,
    station_source: DataFrame,
    tracker: TableSink,
    station_sinks: Sequence[TableSink],
    sensor_sinks: Sequence[TableSink],
    run_dir: str,
    landing_dir: str | None = None,
    archive_dir: str | None = None,
    run_time: datetime | None = None,
    remove_archived: Callable[[str], None] | None = None,
    ledger_dir: str | None = None,
    trail: timedelta | None = None,
) -> DataFrame:
    """Run (or resume) one load; returns ``(destination, rows_written)`` per destination.

    ``run_time`` (default: now) stamps the archive keys and is the landing
    cutoff: files modified later are left for the next run.
    ``remove_archived`` is the landing folder owner's function that deletes
    an original once its archive copy is verified; without it the files are
    copied and kept.

    ``ledger_dir`` (default: ``landing_ledger`` beside the run folder) notes how
    far each landed file is loaded; all loads of a landing folder must share it.
    With ``trail``, station rows inserted less than that before ``run_time`` are
    left for the next load, so rows committed late are not missed.
    """
    run_time = run_time or datetime.now(timezone.utc)
    ledger_dir = ledger_dir or f"{run_dir.rstrip('/').rsplit('/', 1)[0]}/landing_ledger"
    snap = stage_snapshot(
        spark, station_source, tracker.read(spark, TRACKER), landing_dir, run_dir, run_time,
        ledger_dir, None if trail is None else run_time - trail,
    )
    written: list[tuple[str, int]] = []
    station_rows = snap.station(spark).select(*STATION_COLUMNS)
    for sink in station_sinks:
        written.append((sink.name, _append_once(run_dir, sink, station_rows, snap.station_rows, snap.name)))
    sensor_rows = snap.sensor(spark).select(*SENSOR_FIELDS) if landing_dir else None
    for sink in sensor_sinks:
        n = snap.sensor_rows if sensor_rows is not None else 0
        if sensor_rows is None:
            written.append((sink.name, 0))
            continue
        written.append((sink.name, _append_once(run_dir, sink, sensor_rows, n, snap.name)))

    advanced = done(run_dir, "watermark")
    if advanced is None:
        moved = snap.range_end is not None and snap.range_end != snap.range_start
        if moved:
            mark = spark.range(1).select(instant_literal(snap.range_end).alias("last_loaded_time"))
            tracker.append(mark)
        advanced = {"rows": 1 if moved else 0}
        mark_done(run_dir, "watermark", **advanced)
    written.append((TRACKER_DESTINATION, advanced["rows"]))

    if landing_dir is not None and done(run_dir, "ledger") is None:
        taken = spark.read.parquet(f"{snap.folder}/taken").withColumn("archived", F.lit(False))
        note_load(taken, ledger_dir, snap.ledger_load)
        mark_done(run_dir, "ledger", load=snap.ledger_load)
    if landing_dir is not None and archive_dir is not None and done(run_dir, "archive") is None:
        outcome = archive_files(
            snap.manifest(spark).withColumn("loaded_bytes", F.col("n_bytes")), landing_dir, archive_dir,
            run_time, remove_original=remove_archived,
        )
        report = f"{run_dir}/archive-{uuid.uuid4().hex}"
        outcome.write.parquet(report)
        _note_archived(spark, snap, report, ledger_dir)
        mark_done(run_dir, "archive", folder=report)
    return spark.createDataFrame(written, "destination string, rows_written bigint")


def _note_archived(spark: SparkSession, snap: Snapshot, report: str, ledger_dir: str) -> None:
    """Note which files of a load are archived; a removed one starts anew if its name returns."""
    status = spark.read.parquet(report).select("file_name", "status")
    taken = spark.read.parquet(f"{snap.folder}/taken").join(status, "file_name", "left")
    removed = F.coalesce(F.col("status") == "archived", F.lit(False))
    entries = taken.select(
        "file_name",
        F.when(removed, 0).otherwise(F.col("lines")).alias("lines"),
        F.when(~removed, F.col("n_bytes")).alias("n_bytes"),
        F.coalesce(F.col("status") == "copied", F.lit(False)).alias("archived"),
    )
    note_load(entries, ledger_dir, snap.ledger_load)


def archive_outcome(spark: SparkSession, run_dir: str) -> DataFrame:
    """The archive report of a run: one row per file with its key and status."""
    return spark.read.parquet(done(run_dir, "archive")["folder"])


def full_reload(
    spark: SparkSession,
    station_source: DataFrame,
    target_base: str,
    tracker: TableSink,
) -> DataFrame:
    """Rebuild the target from the whole source, then store the new watermark.

    Used for a first load or after a reset, when no watermark counts. The
    rebuilt table replaces the old one as a new version (readers switch in one
    step); the watermark is stored only after that.
    """
    publish_version(newest_station_days(station_source), target_base)
    rebuilt = read_current(spark, target_base, schema=STATION)
    newest = newest_insert_micros(rebuilt)
    if newest is not None:
        tracker.append(
            spark.range(1).select(instant_literal(newest).alias("last_loaded_time"))
        )
    return read_current(spark, target_base, schema=STATION)


def staged_increment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the station increment with its watermark range and read the stage back."""
    folder = f"{run_dir(spark, 'stage_increment')}/station"
    stage_station_increment(
        spark, station_source(spark, tables_dir), read_table(spark, tables_dir, TRACKER_TABLE), folder
    )
    return spark.read.parquet(folder)


def warehouse_append(
    spark: SparkSession, tables_dir: str, fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """Append a load's sensor readings to a warehouse table and read the table back.

    The connector format and options are the caller's; by default the
    warehouse table is a Parquet folder under the shared folder.
    """

    path = f"{run_dir(spark, 'warehouse')}/sensor_data" if fmt == "parquet" else None
    sink = TableSink("sensor_data", fmt, path, options or {})
    sink.append(sensor_readings(spark, tables_dir).select(*SENSOR_FIELDS))
    return sink.read(spark)


LOAD_COUNTS_SQL = (
    f"SELECT (SELECT count(*) FROM ({DEDUPE_STATION_DAYS_SQL})) AS station_rows, "
    f"(SELECT count(*) FROM ({SENSOR_READINGS_SQL})) AS sensor_rows"
)


def snapshot_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station and sensor rows a load is about to write, counted from its staged snapshot.

    The station increment and the typed sensor readings are staged once;
    the counts are read from the staged files, the same rows every sink of
    the load would write.
    """
    folder = run_dir(spark, "load_counts")
    _, _, station_rows = stage_station_increment(
        spark, station_source(spark, tables_dir), read_table(spark, tables_dir, TRACKER_TABLE),
        f"{folder}/station",
    )
    sensor_readings(spark, tables_dir).write.parquet(f"{folder}/sensor")
    sensor_rows = spark.read.parquet(f"{folder}/sensor").count()
    return spark.createDataFrame(
        [(station_rows, sensor_rows)], "station_rows bigint, sensor_rows bigint"
    )


def merge_into_target(
    spark: SparkSession, target_base: str, increment: DataFrame, target_keys_unique: bool = False
) -> DataFrame:
    """Merge an increment into a versioned target so it keeps one row per station day.

    The merged table is written as a new version and published with one
    version marker, so readers see the old table or the new one, never a
    half-merged state. Merging the same increment again changes nothing.
    Pass ``target_keys_unique=True`` when the current version came from an
    earlier merge: its untouched rows are then copied without a shuffle.
    """
    current = read_current(spark, target_base, schema=STATION)
    merged = merge_newest(
        current, increment.select(*STATION_COLUMNS), target_keys_unique=target_keys_unique
    )
    publish_version(merged, target_base)
    return read_current(spark, target_base, schema=STATION)



def load_history(spark: SparkSession, runs_root: str) -> DataFrame:
    """One row per load run folder under ``runs_root``, read from its completion markers.

    Shows the range each run staged, the rows written per destination so far,
    whether the watermark moved and whether the files were archived; a run
    that failed part-way shows only the steps it finished. Only the small
    marker files are read.
    """
    from pyarrow import fs

    f, root = filesystem(runs_root)
    rows = []
    if f.get_file_info(root).type != fs.FileType.NotFound:
        for info in f.get_file_info(fs.FileSelector(root)):
            if info.type != fs.FileType.Directory:
                continue
            run = f"{runs_root.rstrip('/')}/{info.base_name}"
            snapshot = done(run, "snapshot")
            if snapshot is None:
                continue
            sinks = {
                step["name"]: step["rows"] for step in completed(run, "sink-") if "name" in step
            }
            mark = done(run, "watermark")
            rows.append(
                (
                    info.base_name,
                    snapshot["range_start"],
                    snapshot["range_end"],
                    snapshot["station_rows"],
                    snapshot["sensor_rows"],
                    snapshot["files"],
                    sinks,
                    None if mark is None else mark["rows"] > 0,
                    done(run, "archive") is not None,
                )
            )
    raw = (
        "run string, range_start bigint, range_end bigint, station_rows bigint, "
        "sensor_rows bigint, files bigint, destinations map<string,bigint>, "
        "watermark_advanced boolean, archived boolean"
    )
    history = spark.createDataFrame(rows, raw)
    return history.select(
        "run",
        F.timestamp_micros("range_start").alias("range_start"),
        F.timestamp_micros("range_end").alias("range_end"),
        "station_rows",
        "sensor_rows",
        "files",
        "destinations",
        "watermark_advanced",
        "archived",
    )
