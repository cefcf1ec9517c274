"""Database sources: whole-table and incremental scans over JDBC.

The incremental scan applies the watermark as a typed filter on the
DataFrame, so Spark sends it to the database inside the generated ``WHERE``
clause (it shows as ``PushedFilters``) instead of splicing text into SQL.
Reading in parallel needs a numeric or time column and its bounds: Spark then
issues one range query per partition.

A database column holding wall-clock times without a zone is read as a time
in the session zone. Run the session (or the connection's server zone
option) in the zone the database writes, so each value keeps its instant;
the watermark itself is carried as epoch microseconds and never shifted.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from monsoon.operators.watermark import newer_than


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    partition_column: str | None = None,
    lower_bound: str | None = None,
    upper_bound: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a whole table with the database's own column types.

    With ``partition_column`` and bounds, the read is split into
    ``num_partitions`` range queries run by parallel tasks.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.options(**dict(properties))
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", str(num_partitions or 1))
        )
    return reader.load()


def jdbc_incremental_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    watermark_micros: int | None,
    time_column: str = "loaded_time",
    **partitioning,
) -> DataFrame:
    """Rows strictly newer than the watermark, filtered inside the database."""
    return newer_than(jdbc_scan(spark, url, table, properties, **partitioning), watermark_micros, time_column)
