"""Station-day queries over a tables folder.

Each function takes a Spark session and the folder holding ``station_data``
(the source), ``final_station`` (the database target as earlier loads left
it) and ``load_tracker`` (the watermark control table), and returns a lazy
DataFrame. The stored watermark is read first as a single scalar, so the
increment's time bound is a literal that Catalyst pushes into the scan.

The ``*_SQL`` constants state the same results in plain SQL over views named
after the tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.functions.timeops import LOCAL_OFFSET_MINUTES, instant_literal, shift, utc_date
from monsoon.operators import quality, reconcile, watermark
from monsoon.operators.dedupe import exact_copies, newest_station_days
from monsoon.schemas import STATION_COLUMNS
from monsoon.session import run_dir
from monsoon.sinks.tables import file_sink, load_partitions
from monsoon.sources.tables import (
    STATION_SOURCE,
    STATION_TARGET,
    TRACKER,
    read_table,
)


def stored_watermark(spark: SparkSession, tables_dir: str) -> int | None:
    """The stored watermark as epoch microseconds, or ``None`` for a full load."""
    return watermark.watermark_micros(read_table(spark, tables_dir, TRACKER))


def station_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STATION_SOURCE).select(*STATION_COLUMNS)


def station_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STATION_TARGET).select(*STATION_COLUMNS)


def increment(spark: SparkSession, tables_dir: str, mark: int | None = None) -> DataFrame:
    """Source rows inserted strictly after the watermark (all rows when there is none)."""
    if mark is None:
        mark = stored_watermark(spark, tables_dir)
    return watermark.newer_than(station_source(spark, tables_dir), mark)


# Shared SQL pieces: the stored watermark and the increment it bounds.
_W = "(SELECT max(last_loaded_time) FROM load_tracker)"
_INCREMENT = f"(SELECT * FROM station_data WHERE {_W} IS NULL OR loaded_time > {_W})"
_COLS = "station_id, date, min_temp, max_temp, avg_humidity, precipitation_mm, loaded_time"
_NEWEST_ORDER = (
    "loaded_time DESC NULLS LAST, min_temp DESC NULLS LAST, max_temp DESC NULLS LAST, "
    "avg_humidity DESC NULLS LAST, precipitation_mm DESC NULLS LAST"
)


def _newest_sql(rows: str) -> str:
    return (
        f"SELECT {_COLS} FROM (SELECT *, row_number() OVER (PARTITION BY station_id, date "
        f"ORDER BY {_NEWEST_ORDER}) AS rn FROM {rows}) WHERE rn = 1"
    )


def read_stored_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the greatest non-NULL tracker time, NULL meaning "load everything"."""
    return watermark.read_watermark(read_table(spark, tables_dir, TRACKER))


READ_WATERMARK_SQL = f"SELECT {_W} AS watermark"


def rows_since_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows newer than the stored watermark, bound pushed into the scan."""
    return increment(spark, tables_dir)


ROWS_SINCE_WATERMARK_SQL = f"SELECT {_COLS} FROM {_INCREMENT}"


def scan_station_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole source table with its own column types."""
    return station_source(spark, tables_dir)


SCAN_STATION_TABLE_SQL = f"SELECT {_COLS} FROM station_data"


def dedupe_station_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The increment reduced to its newest row per station and date."""
    return newest_station_days(increment(spark, tables_dir))


DEDUPE_STATION_DAYS_SQL = _newest_sql(_INCREMENT)


def next_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The watermark after loading the current increment; never below the stored one."""
    mark = stored_watermark(spark, tables_dir)
    return watermark.advance_watermark(increment(spark, tables_dir, mark), mark)


def stored_next_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the increment into a station table, then store the new watermark and read it back."""
    folder = run_dir(spark, "advance_watermark")
    tracker = file_sink("load_tracker", f"{folder}/load_tracker")
    tracker.append(read_table(spark, tables_dir, TRACKER))
    load_partitions("final_station", f"{folder}/final_station").append_load(
        dedupe_station_days(spark, tables_dir), "increment"
    )
    before = stored_watermark(spark, tables_dir)
    mark = next_watermark(spark, tables_dir).select(F.col("new_watermark").alias("last_loaded_time"))
    tracker.append(mark.where(~F.col("last_loaded_time").eqNullSafe(instant_literal(before))))
    return watermark.read_watermark(tracker.read(spark)).withColumnRenamed("watermark", "new_watermark")


NEXT_WATERMARK_SQL = (
    f"SELECT greatest(coalesce(max(loaded_time), {_W}), coalesce({_W}, max(loaded_time))) "
    f"AS new_watermark FROM {_INCREMENT}"
)


def shifted_insert_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each insert time with the fixed +05:30 offset subtracted and added."""
    t = station_source(spark, tables_dir).select("loaded_time")
    return t.select(
        "loaded_time",
        shift("loaded_time", -LOCAL_OFFSET_MINUTES).alias("earlier"),
        shift("loaded_time", LOCAL_OFFSET_MINUTES).alias("later"),
    )


SHIFTED_INSERT_TIMES_SQL = (
    "SELECT loaded_time, loaded_time - INTERVAL 330 MINUTE AS earlier, "
    "loaded_time + INTERVAL 330 MINUTE AS later FROM station_data"
)


def rows_on_watermark_boundary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows inserted exactly at a stored watermark second, with that value."""
    return watermark.rows_on_watermark(
        station_source(spark, tables_dir), read_table(spark, tables_dir, TRACKER)
    )


ROWS_ON_WATERMARK_BOUNDARY_SQL = (
    f"SELECT {_COLS}, w.watermark FROM station_data s JOIN (SELECT DISTINCT last_loaded_time "
    "AS watermark FROM load_tracker WHERE last_loaded_time IS NOT NULL) w "
    "ON s.loaded_time = w.watermark"
)


def full_reload_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The target rebuilt from the whole source: newest row per station and date."""
    return newest_station_days(station_source(spark, tables_dir))


FULL_RELOAD_ROWS_SQL = _newest_sql("station_data")


def upserted_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The target after merging the increment: one current row per station and date."""
    return reconcile.merge_newest(station_target(spark, tables_dir), increment(spark, tables_dir))


UPSERTED_TARGET_SQL = _newest_sql(
    f"(SELECT {_COLS} FROM final_station UNION ALL SELECT {_COLS} FROM {_INCREMENT})"
)


def reconcile_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows missing from the target, or in excess there, against the source up to the watermark."""
    mark = stored_watermark(spark, tables_dir)
    source = station_source(spark, tables_dir)
    loaded = watermark.within_range(source, None, mark) if mark is not None else source.where(
        F.lit(False)
    )
    return reconcile.multiset_difference(loaded, station_target(spark, tables_dir), STATION_COLUMNS)


RECONCILE_LOADS_SQL = f"""
WITH src AS (SELECT {_COLS} FROM station_data WHERE loaded_time <= {_W}),
counts AS (
  SELECT {_COLS}, sum(s) - sum(t) AS d FROM (
    SELECT {_COLS}, 1 AS s, 0 AS t FROM src
    UNION ALL SELECT {_COLS}, 0, 1 FROM final_station) u
  GROUP BY ALL)
SELECT {_COLS}, side FROM (
  SELECT {_COLS}, CASE WHEN d > 0 THEN 'missing' ELSE 'extra' END AS side,
         unnest(range(CAST(abs(d) AS BIGINT))) AS copy_no
  FROM counts WHERE d <> 0)
"""


def recurring_station_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Increment keys that earlier loads already wrote to the target."""
    inc = newest_station_days(increment(spark, tables_dir))
    return reconcile.recurring_keys(inc, station_target(spark, tables_dir))


RECURRING_STATION_KEYS_SQL = f"""
WITH inc AS ({DEDUPE_STATION_DAYS_SQL}),
tgt AS (SELECT station_id, date, count(*) AS target_rows, max(loaded_time) AS target_latest
        FROM final_station GROUP BY station_id, date)
SELECT i.station_id, i.date, t.target_rows, t.target_latest, i.loaded_time AS increment_loaded_time
FROM inc i JOIN tgt t
  ON i.station_id IS NOT DISTINCT FROM t.station_id AND i.date IS NOT DISTINCT FROM t.date
"""


def duplicate_rows_in_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target rows present more than once, with their number of copies."""
    return exact_copies(station_target(spark, tables_dir))


DUPLICATE_ROWS_IN_TARGET_SQL = (
    f"SELECT {_COLS}, count(*) AS copies FROM final_station GROUP BY ALL HAVING count(*) >= 2"
)


def validated_station_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source row with ``valid`` and the first failing check as ``reason``."""
    return quality.validate_station_days(station_source(spark, tables_dir))


VALIDATED_STATION_DAYS_SQL = f"""
SELECT {_COLS}, reason IS NULL AS valid, reason FROM (
  SELECT *, CASE
    WHEN station_id IS NULL OR date IS NULL THEN 'missing_key'
    WHEN loaded_time IS NULL THEN 'missing_time'
    WHEN min_temp IS NULL OR max_temp IS NULL OR max_temp < min_temp THEN 'bad_temps'
    WHEN avg_humidity IS NULL OR avg_humidity < 0 OR avg_humidity > 100 THEN 'bad_humidity'
    WHEN precipitation_mm IS NULL OR precipitation_mm < 0 THEN 'bad_precipitation'
  END AS reason FROM station_data)
"""


def approx_distinct_keys(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact row count and estimated distinct stations and station-day keys of a load.

    HyperLogLog++ sketches merge across tasks, so the estimate needs no
    shuffle of the keys themselves. A key with a NULL part still counts.
    """
    inc = increment(spark, tables_dir)
    return inc.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("station_id", rsd).cast("double").alias("stations_est"),
        F.approx_count_distinct(F.struct("station_id", "date"), rsd)
        .cast("double")
        .alias("keys_est"),
    )


def report_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC insert day: how many days behind their insert the reported dates lie.

    Rows without a date or insert time are left out. Exact partial aggregates
    (count, min, mean, max), so a busy day costs no more than a quiet one.
    """
    rows = station_source(spark, tables_dir).where(
        F.col("date").isNotNull() & F.col("loaded_time").isNotNull()
    )
    day = utc_date("loaded_time")
    lag = F.datediff(day, F.col("date"))
    return rows.groupBy(day.alias("insert_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(lag).alias("min_lag_days"),
        F.avg(lag).alias("avg_lag_days"),
        F.max(lag).alias("max_lag_days"),
    )


REPORT_LAG_SQL = """
SELECT CAST(loaded_time AT TIME ZONE 'UTC' AS DATE) AS insert_day, count(*) AS rows,
  min(CAST(loaded_time AT TIME ZONE 'UTC' AS DATE) - date) AS min_lag_days,
  avg(CAST(loaded_time AT TIME ZONE 'UTC' AS DATE) - date) AS avg_lag_days,
  max(CAST(loaded_time AT TIME ZONE 'UTC' AS DATE) - date) AS max_lag_days
FROM station_data WHERE date IS NOT NULL AND loaded_time IS NOT NULL GROUP BY 1
"""


def coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station in the target, each day inside its reported range with no row.

    The range is the station's first to last reported date. Days are
    generated per station from that range (bounded by its length, not by the
    station's row count) and matched against the distinct days present, so a
    station with very many rows is reduced before the join.
    """
    target = station_target(spark, tables_dir).where(
        F.col("station_id").isNotNull() & F.col("date").isNotNull()
    )
    present = target.select("station_id", F.col("date").alias("day")).distinct()
    spans = target.groupBy("station_id").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    days = spans.select(
        "station_id", F.explode(F.sequence("first", "last")).alias("day")
    )
    return days.join(present, ["station_id", "day"], "left_anti").select(
        "station_id", F.col("day").alias("missing_day")
    )


COVERAGE_GAPS_SQL = """
WITH t AS (SELECT station_id, date FROM final_station
           WHERE station_id IS NOT NULL AND date IS NOT NULL),
spans AS (SELECT station_id, min(date) AS first, max(date) AS last FROM t GROUP BY 1),
days AS (SELECT station_id, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day
         FROM spans)
SELECT station_id, day AS missing_day FROM days
WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.station_id = days.station_id AND t.date = days.day)
"""
