"""Sensor landing queries over a tables folder.

``sensor_landing`` holds every line of every file in the landing folder, with
its file name and line number, all fields still text; ``landed_files`` lists
the folder. These functions type, check, deduplicate and summarise the lines
as the loader does, and name the files' archive keys.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.functions.timeops import run_stamp, to_micros
from monsoon.operators import sensors
from monsoon.operators.quality import validate_sensor_rows
from monsoon.schemas import SENSOR_FIELDS
from monsoon.session import run_dir
from monsoon.sinks.landing import land_sensor_csv
from monsoon.sinks.tables import stored
from monsoon.sources.landing import read_landing_lines
from monsoon.sources.tables import LANDED_FILES, SENSOR_LANDING, read_table

# Run time and cutoff of the example load the sample tables describe.
EXAMPLE_RUN_TIME = datetime(2025, 7, 1, 0, 0, 0, tzinfo=timezone.utc)
EXAMPLE_CUTOFF = datetime(2025, 6, 16, 0, 0, 0, tzinfo=timezone.utc)
ARCHIVE_PREFIX = "sensor_backup/"


def landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SENSOR_LANDING)


def landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LANDED_FILES)


def sensor_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings of every landed '.csv' file, lineage kept."""
    return sensors.type_sensor_lines(landing_lines(spark, tables_dir))


# The typing rules in SQL: '.csv' files only, repeated headers skipped, times
# with a zone offset, measures that are plain decimals after trimming spaces.
_MEASURE = (
    "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+([.][0-9]+)?') "
    "THEN CAST(trim({c}) AS DOUBLE) END AS {c}"
)
_TIME_OK = (
    "regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
    "(Z|[+-][0-9]{2}:[0-9]{2})')"
)
SENSOR_READINGS_SQL = f"""
SELECT file_name, line_no, nullif(Sensor_id, '') AS Sensor_id, nullif(location, '') AS location,
  CASE WHEN {_TIME_OK} THEN
    try_strptime(replace(replace(timestamp, 'T', ' '), 'Z', '+00:00'), '%Y-%m-%d %H:%M:%S%z')
  END AS timestamp,
  {', '.join(_MEASURE.format(c=c) for c in ['temp_celsius', 'humidity_percent', 'rain_mm'])}
FROM sensor_landing
WHERE suffix(file_name, '.csv')
  AND NOT coalesce(Sensor_id = 'Sensor_id' AND location = 'location' AND timestamp = 'timestamp'
    AND temp_celsius = 'temp_celsius' AND humidity_percent = 'humidity_percent'
    AND rain_mm = 'rain_mm', false)
"""


def sensor_reading_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line's time text and the UTC instant it names."""
    return sensors.sensor_reading_times(landing_lines(spark, tables_dir))


SENSOR_READING_TIMES_SQL = f"""
SELECT file_name, line_no, timestamp AS timestamp_text,
  CASE WHEN {_TIME_OK} THEN
    try_strptime(replace(replace(timestamp, 'T', ' '), 'Z', '+00:00'), '%Y-%m-%d %H:%M:%S%z')
  END AS reading_time
FROM sensor_landing
"""


def validated_sensor_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings with ``valid`` and the first failing range check."""
    return validate_sensor_rows(sensor_readings(spark, tables_dir))


VALIDATED_SENSOR_ROWS_SQL = f"""
SELECT * EXCLUDE (reason), reason IS NULL AS valid, reason FROM (
  SELECT *, CASE
    WHEN Sensor_id IS NULL THEN 'missing_id'
    WHEN timestamp IS NULL THEN 'bad_timestamp'
    WHEN NOT coalesce(temp_celsius BETWEEN -10 AND 60, false) THEN 'bad_temp'
    WHEN NOT coalesce(humidity_percent BETWEEN 30 AND 90, false) THEN 'bad_humidity'
    WHEN NOT coalesce(rain_mm BETWEEN 200 AND 2000, false) THEN 'bad_rain'
  END AS reason FROM ({SENSOR_READINGS_SQL}))
"""


def unique_sensor_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings landed more than once reduced to their first copy."""
    return sensors.drop_repeated_readings(sensor_readings(spark, tables_dir))


_DATA = ", ".join(SENSOR_FIELDS)
UNIQUE_SENSOR_READINGS_SQL = f"""
SELECT file_name, line_no, {_DATA} FROM (
  SELECT *, row_number() OVER (PARTITION BY {_DATA} ORDER BY file_name, line_no) AS rn
  FROM ({SENSOR_READINGS_SQL})) WHERE rn = 1
"""


def daily_sensor_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean readings summarised per sensor and UTC day."""
    return sensors.daily_sensor_summary(sensor_readings(spark, tables_dir))


DAILY_SENSOR_SUMMARY_SQL = f"""
SELECT Sensor_id, CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS readings,
  min(temp_celsius) AS min_temp, max(temp_celsius) AS max_temp, avg(temp_celsius) AS avg_temp,
  avg(humidity_percent) AS avg_humidity, sum(rain_mm) AS total_rain_mm
FROM (SELECT * EXCLUDE (valid, reason) FROM (
  SELECT * EXCLUDE (reason), reason IS NULL AS valid, reason FROM (
    SELECT *, CASE
      WHEN Sensor_id IS NULL THEN 'missing_id'
      WHEN timestamp IS NULL THEN 'bad_timestamp'
      WHEN NOT coalesce(temp_celsius BETWEEN -10 AND 60, false) THEN 'bad_temp'
      WHEN NOT coalesce(humidity_percent BETWEEN 30 AND 90, false) THEN 'bad_humidity'
      WHEN NOT coalesce(rain_mm BETWEEN 200 AND 2000, false) THEN 'bad_rain'
    END AS reason FROM ({UNIQUE_SENSOR_READINGS_SQL}))) WHERE valid)
GROUP BY ALL
"""


def archive_keys(
    spark: SparkSession, tables_dir: str, run_time: datetime = EXAMPLE_RUN_TIME
) -> DataFrame:
    """Each landed file's archive key for one run; only '.csv' names get one."""
    stamp = run_stamp(run_time)
    files = landed_files(spark, tables_dir)
    return files.select(
        "file_name",
        F.when(
            sensors.is_csv_name("file_name"),
            F.concat(F.lit(f"{ARCHIVE_PREFIX}{stamp}_"), F.col("file_name")),
        ).alias("archive_key"),
    )


ARCHIVE_KEYS_SQL = (
    "SELECT file_name, CASE WHEN suffix(file_name, '.csv') "
    "THEN 'sensor_backup/20250701_000000_' || file_name END AS archive_key FROM landed_files"
)


def landing_manifest(
    spark: SparkSession, tables_dir: str, cutoff: datetime = EXAMPLE_CUTOFF
) -> DataFrame:
    """The '.csv' files a load takes at a cutoff, with their reading counts."""
    return sensors.landing_manifest(
        landed_files(spark, tables_dir), sensor_readings(spark, tables_dir), to_micros(cutoff)
    )


def kept_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest as stored with the load, for the archive to take exactly these files."""
    return stored(landing_manifest(spark, tables_dir), "landing-manifest", "manifest")


LANDING_MANIFEST_SQL = f"""
SELECT f.file_name, f.modified_at, coalesce(c.n, 0) AS rows
FROM landed_files f LEFT JOIN (
  SELECT file_name, count(*) AS n FROM ({SENSOR_READINGS_SQL}) GROUP BY file_name) c
  ON f.file_name = c.file_name
WHERE suffix(f.file_name, '.csv') AND f.modified_at <= TIMESTAMPTZ '2025-06-16 00:00:00+00'
"""


def landed_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings landed as new CSV files, then read back with the landing rules."""
    folder = f"{run_dir(spark, 'land_sensor_csv')}/landing"
    land_sensor_csv(sensor_readings(spark, tables_dir), folder)
    back = sensors.type_sensor_lines(read_landing_lines(spark, folder, line_breaks=True))
    return back.select(*SENSOR_FIELDS)
