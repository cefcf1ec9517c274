"""Layout of the landed observations: day partitions and file compaction.

Readers of the observation history usually want a few days. Partitioning the
store by UTC event date lets Spark prune to those days' folders. Frequent
micro-batches leave many small files; compaction rewrites a folder into files
near a target size and publishes the result as a new version, so a reader
sees all old files or all new ones.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from monsoon.functions.timeops import utc_date
from monsoon.operators.observations import stored_observations
from monsoon.plans.messages import messages
from monsoon.schemas import STORED_OBSERVATION, STORED_OBSERVATION_COLUMNS
from monsoon.session import run_dir
from monsoon.storage import filesystem, publish_version, read_current

DEFAULT_TARGET_BYTES = 128 * 1024 * 1024


def write_by_day(observations: DataFrame, path: str) -> None:
    """Append observations partitioned by the UTC date of their event time.

    Rows without an event time go to the partition whose day is NULL. No
    shuffle is added: each task writes a file per day it holds, so a busy
    day is spread over many tasks instead of landing in one.
    """
    by_day = observations.withColumn("day", utc_date("loaded_time"))
    by_day.write.mode("append").partitionBy("day").parquet(path)


def observations_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed observations written by day and read back with their ``day``."""
    path = f"{run_dir(spark, 'observations_by_day')}/store"
    write_by_day(stored_observations(messages(spark, tables_dir)), path)
    return spark.read.parquet(path).select(*STORED_OBSERVATION_COLUMNS, "day")


def folder_bytes(path: str) -> int:
    """Total size of the data files under a folder (metadata files excluded)."""
    from pyarrow import fs

    f, root = filesystem(path)
    infos = f.get_file_info(fs.FileSelector(root, recursive=True))
    return sum(
        i.size
        for i in infos
        if i.type == fs.FileType.File and not i.base_name.startswith(("_", "."))
    )


def compact(
    spark: SparkSession,
    source: str,
    target_base: str,
    target_bytes: int = DEFAULT_TARGET_BYTES,
) -> DataFrame:
    """Rewrite the Parquet folder ``source`` as a new version of ``target_base``.

    The number of output files is the data size over the target size, so
    every file but possibly the last is near the target. The new files are
    written to a fresh version folder before one version marker publishes
    them. Rows, columns and types are unchanged.
    """
    files = max(1, math.ceil(folder_bytes(source) / target_bytes))
    rows = spark.read.schema(STORED_OBSERVATION).parquet(source)
    publish_version(rows.repartition(files), target_base)
    return read_current(spark, target_base, schema=STORED_OBSERVATION)
