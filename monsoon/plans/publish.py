"""The producer job: captured API responses to observation messages on a topic.

Successful responses are flattened, stamped and encoded, then published as
keyless messages; the other responses are written to a log table and never
published. Both outputs come from one pass over the responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monsoon.operators.responses import failed_responses, observation_messages
from monsoon.plans.responses import api_responses
from monsoon.session import run_dir
from monsoon.sinks import messages as topic
from monsoon.sinks.tables import TableSink


def publish_observations(
    responses: DataFrame,
    failures: TableSink,
    fmt: str = "kafka",
    options: dict | None = None,
    path: str | None = None,
) -> None:
    """Log unsuccessful responses, then publish one message per successful response."""
    failures.append(failed_responses(responses))
    topic.publish(observation_messages(responses).select("value"), fmt, options, path)


def published_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the captured responses, log the failed ones, and show what was published for each."""
    folder = run_dir(spark, "publish_observations")
    responses = api_responses(spark, tables_dir)
    failures = TableSink("failed_responses", "parquet", f"{folder}/failed_responses")
    publish_observations(responses, failures, fmt="parquet", path=f"{folder}/topic")
    return observation_messages(responses)


def published_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the captured responses to an empty topic and read it back (key, value)."""
    folder = run_dir(spark, "publish")
    responses = api_responses(spark, tables_dir)
    publish_observations(
        responses,
        TableSink("failed_responses", "parquet", f"{folder}/failed_responses"),
        fmt="parquet",
        path=f"{folder}/topic",
    )
    return spark.read.parquet(f"{folder}/topic").select("key", "value")
