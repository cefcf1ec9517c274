"""Publishing observation messages to a topic.

Each row becomes one message with a NULL key and the encoded JSON value.
With the Kafka sink, Spark's producer flushes before a task reports success,
so a finished write means every message was acknowledged. Any other
writable format can stand in for the topic (a folder of Parquet files holding
``key`` and ``value``), which is how the jobs are exercised without a broker.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyless(values: DataFrame, value_column: str = "value") -> DataFrame:
    return values.select(F.lit(None).cast("binary").alias("key"), F.col(value_column).alias("value"))


def publish(
    values: DataFrame,
    fmt: str = "kafka",
    options: Mapping[str, str] | None = None,
    path: str | None = None,
) -> None:
    """Append each value as one keyless message (Kafka: pass servers and ``topic``)."""
    writer = keyless(values).write.format(fmt).options(**dict(options or {})).mode("append")
    if path is not None:
        writer.save(path)
    else:
        writer.save()
