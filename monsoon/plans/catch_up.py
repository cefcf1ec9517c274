"""Loads that can be repeated: growing landed files, and station days missed in an outage.

Both give every load a name that depends only on what it loads. Its destinations are
partitioned by load, so doing a load again, after a crash at any point, replaces its
own rows and no others.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monsoon.functions.timeops import MICROS_PER_SECOND, instant_literal, to_micros
from monsoon.operators import watermark
from monsoon.operators.dedupe import newest_station_days
from monsoon.operators.ledger import lines_taken, next_load, note_load, read_ledger
from monsoon.operators.sensors import type_sensor_lines
from monsoon.plans.station import station_source
from monsoon.schemas import STATION, STATION_COLUMNS, TRACKER
from monsoon.session import run_dir
from monsoon.sinks.tables import LoadPartitions, TableSink, file_sink, load_partitions
from monsoon.sources.landing import list_landing_files, parse_lines, read_text_lines
from monsoon.sources.tables import TRACKER as TRACKER_TABLE
from monsoon.sources.tables import read_table

MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
LATE_COMMITS = timedelta(hours=1)
STATION_LOAD = T.StructType([*STATION.fields, T.StructField("range_end", T.TimestampType())])


def load_new_lines(
    spark: SparkSession, landing_dir: str, ledger_dir: str, targets: Sequence[LoadPartitions]
) -> int:
    """Load the lines of landed '.csv' files that no earlier load took; returns the load's number.

    The producer may keep appending whole lines to its files, also during the load.
    Each target gets the typed readings with ``file_name`` and ``line_no``; the ledger is
    written last. If a load dies before that, the next one has the same number, takes
    its lines again and replaces what it left. Nothing is removed from the folder.
    """
    load = next_load(spark, ledger_dir)
    ledger = read_ledger(spark, ledger_dir)
    folder = run_dir(spark, "new-lines")
    read_text_lines(spark, landing_dir, taken=ledger).write.parquet(folder)
    lines = spark.read.parquet(folder)
    readings = type_sensor_lines(parse_lines(lines))
    for target in targets:
        target.append_load(readings, str(load))
    sizes = list_landing_files(spark, landing_dir).select("file_name", "n_bytes")
    taken = lines_taken(lines, ledger).join(lines.select("file_name").distinct(), "file_name", "left_semi")
    note_load(taken.join(sizes, "file_name", "left").withColumn("archived", F.lit(False)), ledger_dir, load)
    return load


def day_end(micros: int) -> int:
    """The first midnight UTC at or after an instant, in microseconds since the epoch."""
    return -(-micros // MICROS_PER_DAY) * MICROS_PER_DAY


def catch_up(
    spark: SparkSession,
    source: DataFrame,
    tracker: TableSink,
    targets: Sequence[TableSink],
    now: datetime,
    delay: timedelta = LATE_COMMITS,
) -> int:
    """Replay the daily station loads since the stored watermark; returns how many ran.

    A load covers one UTC day up to and including its closing midnight, and runs only
    once ``delay`` has passed since then, so that rows committed late are in the source.
    The watermark moves to that midnight after all ``targets`` have the load. Stopped at
    any point, the replay goes on with the first load that is not complete; days without
    rows are passed over. ``source`` must not change within a range once its delay is over.
    """
    start = watermark.watermark_micros(tracker.read(spark, TRACKER))
    last = (to_micros(now - delay)) // MICROS_PER_DAY * MICROS_PER_DAY
    loads = 0
    while True:
        waiting = watermark.within_range(source, start, last)
        first = waiting.agg(F.unix_micros(F.min("loaded_time"))).first()[0]
        if first is None:
            return loads
        end = day_end(first)
        rows = newest_station_days(watermark.within_range(source, start, end)).select(*STATION_COLUMNS)
        rows = rows.withColumn("range_end", instant_literal(end))
        name = datetime.fromtimestamp(end // MICROS_PER_SECOND, timezone.utc).strftime("%Y-%m-%d")
        for target in targets:
            target.append_load(rows, name)
        tracker.append(spark.range(1).select(instant_literal(end).alias("last_loaded_time")))
        start = end
        loads += 1


def caught_up_station_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows that the daily loads since the stored watermark append, as read back."""
    base = run_dir(spark, "catch-up")
    tracker = file_sink("load_tracker", f"{base}/load_tracker")
    tracker.append(read_table(spark, tables_dir, TRACKER_TABLE))
    targets = [load_partitions(n, f"{base}/{n}") for n in ("final_station", "weather_station_data")]
    catch_up(spark, station_source(spark, tables_dir), tracker, targets, datetime.now(timezone.utc))
    return targets[0].read(spark, STATION_LOAD).select("range_end", *STATION_COLUMNS)


CAUGHT_UP_STATION_LOADS_SQL = """
SELECT range_end, station_id, date, min_temp, max_temp, avg_humidity, precipitation_mm, loaded_time
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY range_end, station_id, date
    ORDER BY loaded_time DESC, min_temp DESC NULLS LAST, max_temp DESC NULLS LAST,
      avg_humidity DESC NULLS LAST, precipitation_mm DESC NULLS LAST) AS place
  FROM (
    SELECT *, make_timestamptz((ceil(epoch_us(loaded_time) / 86400000000) * 86400000000)::BIGINT) AS range_end
    FROM station_data
    WHERE loaded_time > coalesce((SELECT max(last_loaded_time) FROM load_tracker), '-infinity'::TIMESTAMPTZ)))
WHERE place = 1
"""
