"""Observation-topic queries over a stored copy of the topic.

``weather_messages`` holds the topic as a message source delivers it
(``key``, ``value``, ``topic``, ``partition``, ``offset``, ``timestamp``,
``timestampType``). These functions decode, time, format and inspect the
messages with the same operators the streaming jobs use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.functions.codec import decode_observation, encode_observation
from monsoon.operators import arrival, observations
from monsoon.schemas import MESSAGE_ID, OBSERVATION_FIELDS
from monsoon.sources.tables import WEATHER_MESSAGES, read_table


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, WEATHER_MESSAGES)


# Decoding in SQL: a value is used only when it is a JSON object; text fields
# take any non-null JSON value as text, doubles any JSON number, ints only JSON
# integers in range. Event time needs a 'T', 0 to 6 fraction digits and a zone.
def _text(p: str) -> str:
    return f"CASE WHEN json_type(_j, '$.{p}') = 'VARCHAR' THEN json_extract_string(_j, '$.{p}') END"


def _double(p: str) -> str:
    return (
        f"CASE WHEN json_type(_j, '$.{p}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"THEN CAST(json_extract(_j, '$.{p}') AS DOUBLE) END"
    )


def _int(p: str) -> str:
    return (
        f"CASE WHEN json_type(_j, '$.{p}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract_string(_j, '$.{p}') AS INTEGER) END"
    )


_FIELD_SQL = {
    "location_timestamp": _text("location_timestamp"),
    "city": _text("city"),
    "latitude": _double("latitude"),
    "longitude": _double("longitude"),
    "temperature": _double("temperature"),
    "humidity": _int("humidity"),
    "pressure": _int("pressure"),
    "wind_speed": _double("wind_speed"),
    "weather_description": _text("weather_description"),
}
_ISO = (
    "CASE WHEN regexp_full_match(location_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:"
    "[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})') THEN "
    "TRY_CAST(replace(location_timestamp, 'Z', '+00:00') AS TIMESTAMPTZ) END"
)
DECODED_MESSAGES_CTE = f"""
_raw AS (SELECT *, try(decode(value)) AS _t FROM weather_messages),
_obj AS (SELECT *, CASE WHEN json_valid(_t) AND json_type(_t) = 'OBJECT' THEN _t END AS _j
         FROM _raw),
decoded AS (SELECT topic, "partition", "offset", "timestamp", value, _j IS NOT NULL AS is_object,
  {', '.join(f'{v} AS {k}' for k, v in _FIELD_SQL.items())} FROM _obj),
timed AS (SELECT *, {_ISO} AS loaded_time FROM decoded)
"""
_NINE = ", ".join(OBSERVATION_FIELDS)


def decoded_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine observation fields of every message; malformed ones give NULLs."""
    return observations.decode_messages(messages(spark, tables_dir))


DECODED_MESSAGES_SQL = f"WITH {DECODED_MESSAGES_CTE} SELECT {_NINE} FROM decoded"


def event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's fetch-time text and the instant it names."""
    timed = observations.timed_messages(messages(spark, tables_dir))
    return timed.select(*MESSAGE_ID, "location_timestamp", "loaded_time")


EVENT_TIMES_SQL = (
    f'WITH {DECODED_MESSAGES_CTE} SELECT topic, "partition", "offset", location_timestamp, '
    "loaded_time FROM timed"
)


def conditions_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current-conditions card per message."""
    return observations.conditions_card(messages(spark, tables_dir))


_CARD = (
    "city, CAST(temperature AS VARCHAR) || ' °C' AS temperature_label, "
    "CAST(humidity AS VARCHAR) || ' %' AS humidity_label, "
    "CAST(pressure AS VARCHAR) || ' hPa' AS pressure_label, "
    "CAST(wind_speed AS VARCHAR) || ' m/s' AS wind_label, "
    "weather_description AS description, location_timestamp AS updated_at"
)
CONDITIONS_CARDS_SQL = (
    f'WITH {DECODED_MESSAGES_CTE} SELECT topic, "partition", "offset", {_CARD} FROM decoded'
)


def map_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One map point (lat, lon) per message."""
    return observations.map_points(messages(spark, tables_dir))


MAP_POINTS_SQL = (
    f'WITH {DECODED_MESSAGES_CTE} SELECT topic, "partition", "offset", latitude AS lat, '
    "longitude AS lon FROM decoded"
)

_LATEST = """
latest AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY loaded_time DESC, "timestamp" DESC,
    "partition" DESC, "offset" DESC) AS rn
  FROM timed WHERE city IS NOT NULL AND loaded_time IS NOT NULL) WHERE rn = 1)
"""


def latest_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's newest observation by event time."""
    return observations.latest_per_city(messages(spark, tables_dir))


LATEST_PER_CITY_SQL = f"WITH {DECODED_MESSAGES_CTE}, {_LATEST} SELECT {_NINE}, loaded_time FROM latest"


def latest_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single newest observation across all cities."""
    return observations.latest_overall(messages(spark, tables_dir))


LATEST_OVERALL_SQL = (
    f"WITH {DECODED_MESSAGES_CTE} SELECT {_NINE}, loaded_time FROM timed "
    'WHERE loaded_time IS NOT NULL ORDER BY loaded_time DESC, "timestamp" DESC, '
    '"partition" DESC, "offset" DESC LIMIT 1'
)


def current_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city, its newest observation as a card with its map point."""
    return observations.current_conditions(messages(spark, tables_dir))


CURRENT_CONDITIONS_SQL = (
    f"WITH {DECODED_MESSAGES_CTE}, {_LATEST} SELECT {_CARD}, latitude AS lat, "
    "longitude AS lon FROM latest"
)


def quarantined_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable messages with their raw value and first failing reason."""
    return observations.quarantine_messages(messages(spark, tables_dir))


QUARANTINED_MESSAGES_SQL = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT topic, "partition", "offset", value, reason FROM (
  SELECT *, CASE WHEN NOT is_object THEN 'undecodable' WHEN city IS NULL THEN 'missing_city'
    WHEN loaded_time IS NULL THEN 'bad_time' END AS reason FROM timed)
WHERE reason IS NOT NULL
"""


def first_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages without their redelivered copies."""
    return arrival.first_deliveries(messages(spark, tables_dir))


FIRST_DELIVERIES_SQL = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT topic, "partition", "offset", "timestamp", value FROM (
  SELECT *, row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset",
    topic) AS rn FROM decoded WHERE is_object) WHERE rn = 1
UNION ALL
SELECT topic, "partition", "offset", "timestamp", value FROM decoded WHERE NOT is_object
"""


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that arrived after a newer observation of their city."""
    return arrival.late_messages(messages(spark, tables_dir))


LATE_MESSAGES_SQL = f"""
WITH {DECODED_MESSAGES_CTE},
scan AS (SELECT topic, "partition", "offset", city, loaded_time AS event_time,
  max(loaded_time) OVER (PARTITION BY city ORDER BY "timestamp", "partition", "offset", topic
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen
  FROM timed WHERE city IS NOT NULL AND loaded_time IS NOT NULL)
SELECT *, (epoch_us(newest_seen) - epoch_us(event_time)) / 1e6 AS lateness_seconds
FROM scan WHERE event_time < newest_seen
"""


def delivery_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city, estimated median, 95th and 99th percentile delivery delay."""
    return arrival.delivery_latency_quantiles(messages(spark, tables_dir))


def daily_city_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and UTC day, after dropping redelivered copies."""
    return arrival.daily_city_weather_summary(messages(spark, tables_dir))


DAILY_CITY_SUMMARY_SQL = f"""
WITH {DECODED_MESSAGES_CTE},
firsts AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset",
    topic) AS rn FROM timed WHERE is_object) WHERE rn = 1)
SELECT city, CAST(loaded_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS observations,
  min(temperature) AS min_temperature, max(temperature) AS max_temperature,
  avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity
FROM firsts WHERE city IS NOT NULL AND loaded_time IS NOT NULL GROUP BY ALL
"""


def encoded_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each decoded message re-encoded as JSON with NULL fields written out."""
    src = messages(spark, tables_dir).select(*MESSAGE_ID, decode_observation("value").alias("o"))
    fields = [F.col(f"o.{f}").alias(f) for f in OBSERVATION_FIELDS]
    return src.select(*MESSAGE_ID, encode_observation(*fields).alias("encoded"))


def city_hourly_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and UTC hour: observation count, temperature spread, mean humidity and pressure, top wind."""
    return arrival.city_hourly_conditions(messages(spark, tables_dir))


CITY_HOURLY_CONDITIONS_SQL = f"""
WITH {DECODED_MESSAGES_CTE},
firsts AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset",
    topic) AS rn FROM timed WHERE is_object) WHERE rn = 1
  UNION ALL SELECT *, 1 AS rn FROM timed WHERE NOT is_object)
SELECT city, date_trunc('hour', loaded_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour,
  count(*) AS observations, min(temperature) AS min_temperature,
  max(temperature) AS max_temperature, avg(temperature) AS avg_temperature,
  avg(humidity) AS avg_humidity, avg(pressure) AS avg_pressure, max(wind_speed) AS max_wind_speed
FROM firsts WHERE city IS NOT NULL AND loaded_time IS NOT NULL GROUP BY ALL
"""
