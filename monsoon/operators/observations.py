"""Observation messages: decode, time, format, pick the latest, quarantine.

Messages are decoded once with ``from_json`` against the fixed observation
schema and timed with a strict ISO-8601 parse; both stay inside whole-stage
code generation. Operators take the raw message DataFrame (``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``) and work on batch and
streaming input alike unless noted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monsoon.functions.codec import decode_observation, is_json_object
from monsoon.functions.timeops import parse_iso_instant
from monsoon.schemas import MESSAGE_ID, OBSERVATION_FIELDS, STORED_OBSERVATION_COLUMNS

def decode_messages(messages: DataFrame) -> DataFrame:
    """The nine observation fields of each message; metadata dropped, repeats kept."""
    return messages.select(decode_observation("value").alias("_obs")).select(
        *[F.col(f"_obs.{f}").alias(f) for f in OBSERVATION_FIELDS]
    )


def with_event_time(observations: DataFrame) -> DataFrame:
    """Add ``loaded_time``, the instant named by ``location_timestamp`` (NULL if none)."""
    return observations.withColumn("loaded_time", parse_iso_instant("location_timestamp"))


def timed_messages(messages: DataFrame) -> DataFrame:
    """Message id and broker time, the nine decoded fields and the event time.

    This is the common shape for operators that need both arrival order and
    event time.
    """
    decoded = messages.select(
        *MESSAGE_ID, "timestamp", "value", decode_observation("value").alias("_obs")
    )
    return decoded.select(
        *MESSAGE_ID,
        "timestamp",
        "value",
        *[F.col(f"_obs.{f}").alias(f) for f in OBSERVATION_FIELDS],
        parse_iso_instant(F.col("_obs.location_timestamp")).alias("loaded_time"),
    )


def stored_observations(messages: DataFrame) -> DataFrame:
    """Decoded observations with their event time, the shape landed in Parquet."""
    return with_event_time(decode_messages(messages)).select(*STORED_OBSERVATION_COLUMNS)


def number_text(c: Column, is_double: bool = True) -> Column:
    """Shortest round-trip decimal text; doubles keep one digit after the point.

    Spark writes doubles below 1e-3 or from 1e7 up in scientific notation
    (``1.0E-4``); those are rewritten as plain decimals by moving the point
    through the same digits, at any size.
    """
    text = c.cast("string")
    if not is_double:
        return text
    exponent = F.substring_index(text, "E", -1).try_cast("int")
    digits = F.regexp_replace(F.substring_index(text, "E", 1), "^-|[.]0$|[.]", "")
    whole = F.rpad(digits, F.greatest(exponent + 1, F.lit(0)), "0")
    part = F.substring(digits, exponent + 2, F.length(digits))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    large = F.concat(whole, F.lit("."), F.when(part == "", "0").otherwise(part))
    plain = F.concat(F.when(c < 0, "-").otherwise(""), F.when(exponent < 0, small).otherwise(large))
    return F.when(text.contains("E"), plain).otherwise(text)


def labelled(c: str, unit: str, is_double: bool = True) -> Column:
    """``<value> <unit>``, or NULL when the value is NULL."""
    return F.concat(number_text(F.col(c), is_double), F.lit(f" {unit}"))


def card_columns(temperature_unit: str = "°C") -> list[Column]:
    """Current-conditions labels of an observation; the temperature is not converted."""
    return [
        F.col("city"),
        labelled("temperature", temperature_unit).alias("temperature_label"),
        labelled("humidity", "%", is_double=False).alias("humidity_label"),
        labelled("pressure", "hPa", is_double=False).alias("pressure_label"),
        labelled("wind_speed", "m/s").alias("wind_label"),
        F.col("weather_description").alias("description"),
        F.col("location_timestamp").alias("updated_at"),
    ]


def conditions_card(messages: DataFrame, temperature_unit: str = "°C") -> DataFrame:
    """One card per message: city, four labelled measures, description, update time."""
    decoded = messages.select(*MESSAGE_ID, decode_observation("value").alias("_obs")).select(
        *MESSAGE_ID, "_obs.*"
    )
    return decoded.select(*MESSAGE_ID, *card_columns(temperature_unit))


def map_points(messages: DataFrame) -> DataFrame:
    """One map point per message: ``lat`` and ``lon``, NULLs kept."""
    obs = decode_observation("value")
    return messages.select(
        *MESSAGE_ID, obs["latitude"].alias("lat"), obs["longitude"].alias("lon")
    )


def _usable(timed: DataFrame, require_city: bool = True) -> DataFrame:
    cond = F.col("loaded_time").isNotNull()
    if require_city:
        cond = cond & F.col("city").isNotNull()
    return timed.where(cond)


def latest_per_city(messages: DataFrame) -> DataFrame:
    """Each city's newest observation by event time; a late message never wins.

    Cities are exact text. Ties on event time go to the greatest broker time,
    then partition, then offset. ``max_by`` is a partial aggregate, so a busy
    city is reduced to one candidate per task before the shuffle, and as a
    streaming aggregation its state is one row per city.
    """
    timed = _usable(timed_messages(messages))
    order = F.struct("loaded_time", "timestamp", "partition", "offset", "topic")
    picked = timed.groupBy("city").agg(
        F.max_by(F.struct(*STORED_OBSERVATION_COLUMNS), order).alias("_latest")
    )
    return picked.select(*[F.col(f"_latest.{c}").alias(c) for c in STORED_OBSERVATION_COLUMNS])


def latest_overall(messages: DataFrame) -> DataFrame:
    """The single newest observation of all cities (NULL city allowed); empty if none.

    A top-1 by event time plans as ``TakeOrderedAndProject``: each task keeps
    its own best row and one merge picks the winner.
    """
    timed = _usable(timed_messages(messages), require_city=False)
    return timed.orderBy(
        F.col("loaded_time").desc(),
        F.col("timestamp").desc(),
        F.col("partition").desc(),
        F.col("offset").desc(),
        F.col("topic").desc(),
    ).limit(1).select(*STORED_OBSERVATION_COLUMNS)


def current_conditions(messages: DataFrame, temperature_unit: str = "°C") -> DataFrame:
    """Per city, its newest observation as a card plus its map point."""
    latest = latest_per_city(messages)
    return latest.select(
        *card_columns(temperature_unit),
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
    )


def quarantine_reason() -> Column:
    """First failing check of a timed message, or NULL when it is usable."""
    return (
        F.when(~is_json_object("value"), F.lit("undecodable"))
        .when(F.col("city").isNull(), F.lit("missing_city"))
        .when(F.col("loaded_time").isNull(), F.lit("bad_time"))
    )


def with_quarantine_reason(messages: DataFrame) -> DataFrame:
    """Timed messages with ``reason``, NULL for messages that can be used."""
    return timed_messages(messages).withColumn("reason", quarantine_reason())


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot be used, with their raw value and first failing reason."""
    checked = with_quarantine_reason(messages)
    return checked.where(F.col("reason").isNotNull()).select(*MESSAGE_ID, "value", "reason")


def usable_messages(messages: DataFrame) -> DataFrame:
    """The complement of :func:`quarantine_messages`: messages passed on downstream."""
    checked = with_quarantine_reason(messages)
    return checked.where(F.col("reason").isNull()).drop("reason")
