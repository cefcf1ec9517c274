"""Daily data-quality report across the pipeline's inputs.

One row per input, UTC day and failure reason, counting the rows each
validator routes to quarantine: station days by insert day, sensor readings
by reading day, observation messages by broker arrival day. Rows whose day
is unknown (a NULL time) are counted under a NULL day. All three validators
run JVM-side; the counts are partial aggregates, merged in one shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.functions.timeops import utc_date
from monsoon.operators.observations import with_quarantine_reason
from monsoon.operators.quality import split_valid, validate_sensor_rows, validate_station_days
from monsoon.plans.messages import DECODED_MESSAGES_CTE, messages
from monsoon.plans.sensors import VALIDATED_SENSOR_ROWS_SQL, sensor_readings
from monsoon.plans.station import VALIDATED_STATION_DAYS_SQL, station_source
from monsoon.schemas import MESSAGE_ID
from monsoon.session import run_dir
from monsoon.sinks.tables import TableSink, file_sink


def daily_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined rows per input, UTC day and reason."""
    stations = validate_station_days(station_source(spark, tables_dir)).where(~F.col("valid"))
    readings = validate_sensor_rows(sensor_readings(spark, tables_dir)).where(~F.col("valid"))
    bad_messages = with_quarantine_reason(messages(spark, tables_dir)).where(
        F.col("reason").isNotNull()
    )
    failures = (
        stations.select(F.lit("station_data").alias("input"), utc_date("loaded_time").alias("day"), "reason")
        .unionByName(
            readings.select(F.lit("sensor_landing").alias("input"), utc_date("timestamp").alias("day"), "reason")
        )
        .unionByName(
            bad_messages.select(
                F.lit("weather_messages").alias("input"), utc_date("timestamp").alias("day"), "reason"
            )
        )
    )
    return failures.groupBy("input", "day", "reason").agg(F.count(F.lit(1)).alias("rows"))


DAILY_QUALITY_REPORT_SQL = f"""
WITH st AS ({VALIDATED_STATION_DAYS_SQL}), se AS ({VALIDATED_SENSOR_ROWS_SQL}), {DECODED_MESSAGES_CTE},
qm AS (SELECT "timestamp", CASE WHEN NOT is_object THEN 'undecodable'
  WHEN city IS NULL THEN 'missing_city' WHEN loaded_time IS NULL THEN 'bad_time' END AS reason
  FROM timed)
SELECT input, day, reason, count(*) AS rows FROM (
  SELECT 'station_data' AS input, CAST(loaded_time AT TIME ZONE 'UTC' AS DATE) AS day, reason
    FROM st WHERE NOT valid
  UNION ALL SELECT 'sensor_landing', CAST(timestamp AT TIME ZONE 'UTC' AS DATE), reason
    FROM se WHERE NOT valid
  UNION ALL SELECT 'weather_messages', CAST("timestamp" AT TIME ZONE 'UTC' AS DATE), reason
    FROM qm WHERE reason IS NOT NULL)
GROUP BY ALL
"""


def route_checked(
    spark: SparkSession,
    checked: DataFrame,
    destination: TableSink,
    quarantine: TableSink,
    run_dir: str,
) -> tuple[int, int]:
    """Send valid rows to ``destination`` and failing rows, with their reason, to ``quarantine``.

    ``checked`` carries ``valid`` and ``reason`` (from a validator). It is
    evaluated once: the checked rows are staged as Parquet in a fresh folder
    of ``run_dir`` and both sinks read the stage, so they split one identical
    set of rows. Returns ``(valid rows, quarantined rows)``.
    """
    stage = f"{run_dir}/checked-{uuid.uuid4().hex}"
    checked.write.parquet(stage)
    staged = spark.read.parquet(stage)
    valid, failing = split_valid(staged)
    destination.append(valid)
    quarantine.append(failing)
    counts = staged.groupBy("valid").count().collect()
    by_flag = {r["valid"]: r["count"] for r in counts}
    return by_flag.get(True, 0), by_flag.get(False, 0)


def routed(checked: DataFrame, name: str) -> DataFrame:
    """Checked rows after routing: read back from the table ``name`` and its quarantine."""
    spark = checked.sparkSession
    folder = run_dir(spark, f"routed-{name}")
    good, bad = (file_sink(n, f"{folder}/{n}") for n in (name, f"{name}_quarantine"))
    route_checked(spark, checked, good, bad, folder)
    passed = good.read(spark).withColumns({"valid": F.lit(True), "reason": F.lit(None).cast("string")})
    return passed.unionByName(bad.read(spark)).select(*checked.columns)


def routed_station_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station days with their verdict; only valid ones reach the station table."""
    return routed(validate_station_days(station_source(spark, tables_dir)), "final_station")


def routed_sensor_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor readings with their verdict; only valid ones reach the sensor table."""
    return routed(validate_sensor_rows(sensor_readings(spark, tables_dir)), "final_sensor")


def quarantined_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot be used, from the quarantine table; the others were passed on."""
    checked = with_quarantine_reason(messages(spark, tables_dir))
    rows = routed(checked.withColumn("valid", F.col("reason").isNull()), "observations")
    return rows.where(~F.col("valid")).select(*MESSAGE_ID, "value", "reason")
