"""Queries that spot faulty sensors and changed producers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monsoon.functions.codec import json_object
from monsoon.functions.timeops import utc_date
from monsoon.operators.arrival import ARRIVAL, prior_max
from monsoon.operators.observations import timed_messages
from monsoon.operators.quality import validate_sensor_rows
from monsoon.operators.sensors import drop_repeated_readings
from monsoon.plans.messages import DECODED_MESSAGES_CTE, messages
from monsoon.plans.sensors import (
    SENSOR_READINGS_SQL,
    UNIQUE_SENSOR_READINGS_SQL,
    VALIDATED_SENSOR_ROWS_SQL,
    sensor_readings,
)
from monsoon.schemas import OBSERVATION_FIELDS

MARGIN = 30.0
KELVIN = 273.15


def clean_readings(readings: DataFrame) -> DataFrame:
    """Readings landed once each that pass every range check."""
    return validate_sensor_rows(drop_repeated_readings(readings)).where("valid").drop("valid", "reason")


CLEAN_READINGS_SQL = "SELECT * EXCLUDE (valid, reason) FROM ({}) WHERE valid".format(
    VALIDATED_SENSOR_ROWS_SQL.replace(SENSOR_READINGS_SQL, UNIQUE_SENSOR_READINGS_SQL)
)


def outlying_readings(readings: DataFrame, margin: float = MARGIN) -> DataFrame:
    """Readings over ``margin`` °C away from the median of their sensor's UTC day.

    Equal temperatures are counted before they meet, so that a day's median comes
    from its distinct temperatures, however many readings a sensor sends.
    """
    rows = readings.withColumn("day", utc_date("timestamp"))
    counts = rows.groupBy("Sensor_id", "day", "temp_celsius").agg(F.count("*").alias("n"))
    medians = counts.groupBy("Sensor_id", "day").agg(
        F.percentile("temp_celsius", 0.5, F.col("n")).alias("median_temp")
    )
    departure = F.round(F.col("temp_celsius") - F.col("median_temp"), 6)
    return (
        rows.join(medians, ["Sensor_id", "day"])
        .withColumn("departure", departure)
        .where(F.abs("departure") > margin)
        .select("file_name", "line_no", "Sensor_id", "timestamp", "temp_celsius", "median_temp", "departure")
    )


def sensor_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean readings far from what the same sensor read that day, for review."""
    return outlying_readings(clean_readings(sensor_readings(spark, tables_dir)))


SENSOR_OUTLIERS_SQL = f"""
SELECT file_name, line_no, Sensor_id, timestamp, temp_celsius, median_temp, departure FROM (
  SELECT *, round(temp_celsius - median_temp, 6) AS departure FROM (
    SELECT *, median(temp_celsius) OVER (
      PARTITION BY Sensor_id, CAST(timestamp AT TIME ZONE 'UTC' AS DATE)) AS median_temp
    FROM ({CLEAN_READINGS_SQL})))
WHERE abs(departure) > {MARGIN}
"""


def with_weather(readings: DataFrame, topic: DataFrame) -> DataFrame:
    """Each reading beside its city's newest observation at or before its time.

    Observations and readings of a city share one time line, cut into minutes: a
    reading looks back within its minute and takes the rest from the summaries of
    earlier minutes. No city is one task's work, and no pairs are formed.
    """
    seen = timed_messages(topic).where("city IS NOT NULL AND loaded_time IS NOT NULL AND temperature IS NOT NULL")
    first = seen.groupBy("city", "loaded_time").agg(
        F.min_by("temperature", F.struct(*ARRIVAL)).alias("temperature")
    )
    observations = first.select(
        F.col("city").alias("location"),
        F.col("loaded_time").alias("at"),
        F.lit(0).alias("turn"),
        F.struct(F.col("loaded_time").alias("at"), "temperature").alias("observation"),
    )
    placed = readings.where("location IS NOT NULL").withColumns({"at": F.col("timestamp"), "turn": F.lit(1)})
    line = placed.unionByName(observations, allowMissingColumns=True)
    found = prior_max(line, ["location"], ["at", "turn"], "observation", "found", "at").where("turn = 1")
    found = found.select(*readings.columns, "found").unionByName(
        readings.where("location IS NULL"), allowMissingColumns=True
    )
    celsius = F.col("found.temperature") - KELVIN
    return found.select(
        *("file_name", "line_no", "Sensor_id", "location", "timestamp", "temp_celsius"),
        F.col("found.at").alias("observed_at"),
        F.round(celsius, 6).alias("observed_celsius"),
        F.round(F.col("temp_celsius") - celsius, 6).alias("difference"),
    )


def sensor_weather_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean sensor reading beside the weather reported for its city at that time."""
    return with_weather(clean_readings(sensor_readings(spark, tables_dir)), messages(spark, tables_dir))


SENSOR_WEATHER_COMPARISON_SQL = f"""
WITH {DECODED_MESSAGES_CTE},
seen AS (SELECT * FROM timed
  WHERE city IS NOT NULL AND loaded_time IS NOT NULL AND temperature IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY city, loaded_time ORDER BY "timestamp", "partition", "offset") = 1)
SELECT file_name, line_no, Sensor_id, location, r.timestamp, temp_celsius, loaded_time AS observed_at,
  round(temperature - {KELVIN}, 6) AS observed_celsius,
  round(temp_celsius - (temperature - {KELVIN}), 6) AS difference
FROM ({CLEAN_READINGS_SQL}) r
ASOF LEFT JOIN seen ON r.location = seen.city AND r.timestamp >= seen.loaded_time
"""


def value_kind(value: Column, schema: Column) -> Column:
    """What kind of JSON value a variant of this schema holds.

    A number beyond 64 bits that is written with a fraction of zeros counts as an
    integer, and an integer of over 38 digits as a number.
    """
    wide = F.abs(F.try_variant_get(value, "$", "double")) >= 2.0**63
    return (
        F.when(schema == "STRING", "string")
        .when(schema == "BIGINT", "integer")
        .when(schema.startswith("DECIMAL"), F.when(schema.endswith(",0)") & wide, "integer").otherwise("number"))
        .when(schema.isin("DOUBLE", "FLOAT"), "number")
        .when(value.isNull() | (schema == "VOID"), "null")
        .otherwise(F.lower(F.substring_index(schema, "<", 1)))
    )


def field_kinds(topic: DataFrame) -> DataFrame:
    """Per UTC day of arrival, field and kind of value: how many messages have it.

    Messages that are no JSON objects are left out. An observation field that an object
    lacks has the kind ``missing`` there, so each such field's counts add up to the
    day's objects. Of a key written twice, the first value counts. Messages are counted
    by the whole list of their fields and kinds first, of which there are few.
    """
    # Each step binds its result, so that a message is parsed once and a value looked at once.
    values = F.transform(
        F.map_entries(json_object("value", T.VariantType())),
        lambda e: F.struct(e["key"].alias("field"), e["value"].alias("value"), F.schema_of_variant(e["value"]).alias("schema")),
    )
    kinds = F.transform(
        values, lambda v: F.struct(v["field"].alias("field"), value_kind(v["value"], v["schema"]).alias("kind"))
    )
    lists = topic.groupBy(utc_date("timestamp").alias("day"), kinds.alias("kinds")).agg(F.count("*").alias("n"))
    first = F.transform(
        F.array_distinct("kinds.field"),
        lambda field: F.get(F.filter("kinds", lambda k: k["field"] == field), F.lit(0)),
    )
    lacking = F.transform(
        F.array_except(F.array(*map(F.lit, OBSERVATION_FIELDS)), F.col("kinds.field")),
        lambda field: F.struct(field.alias("field"), F.lit("missing").alias("kind")),
    )
    # The outer explode keeps Spark from testing, and so parsing, every message beforehand.
    return (
        lists.select("day", "n", F.explode_outer(F.concat(first, lacking)).alias("of"))
        .where("of IS NOT NULL")
        .groupBy("day", "of.field", "of.kind")
        .agg(F.sum("n").alias("messages"))
    )


def observation_field_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which fields the topic's messages carry per day, and in what kind of value."""
    return field_kinds(messages(spark, tables_dir))


_FIELDS = ", ".join(f"'{field}'" for field in OBSERVATION_FIELDS)
OBSERVATION_FIELD_DRIFT_SQL = f"""
WITH {DECODED_MESSAGES_CTE},
objects AS (SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, _j, json_keys(_j) AS keys
  FROM _obj WHERE _j IS NOT NULL),
found AS (
  SELECT day, field, json_type(_j, '$."' || field || '"') AS type
  FROM (SELECT day, _j, unnest(list_distinct(keys)) AS field FROM objects)
  UNION ALL
  SELECT day, field, 'missing'
  FROM (SELECT day, keys, unnest([{_FIELDS}]) AS field FROM objects) WHERE NOT list_contains(keys, field))
SELECT day, field, CASE type
    WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
    WHEN 'HUGEINT' THEN 'integer' WHEN 'DOUBLE' THEN 'number' ELSE lower(type) END AS kind,
  count(*) AS messages
FROM found GROUP BY ALL
"""
