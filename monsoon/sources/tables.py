"""Readers for the pipeline's stored tables.

A tables folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Readers return lazy DataFrames so filters and projections applied later reach
the Parquet scan (``PushedFilters`` / ``ReadSchema``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STATION_SOURCE = "station_data"
STATION_TARGET = "final_station"
TRACKER = "load_tracker"
SENSOR_LANDING = "sensor_landing"
LANDED_FILES = "landed_files"
API_RESPONSES = "api_responses"
WEATHER_MESSAGES = "weather_messages"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_pattern(folder: str, name: str) -> str:
    """One stored table for a file stream, whether it is one file or a folder of files.

    Spark streams a single file only where its path is a pattern.
    """
    path = table_path(folder, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table of a tables folder."""
    return spark.read.parquet(table_path(folder, name))
