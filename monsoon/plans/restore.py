"""Rebuilding the sensor table from the archived landing files alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.operators.archive import ARCHIVE_PREFIX
from monsoon.operators.sensors import type_sensor_lines
from monsoon.schemas import SENSOR_FIELDS
from monsoon.session import run_dir
from monsoon.sources.landing import read_landing_lines

RESTORED = ["archive_key", "line_no", *SENSOR_FIELDS]


def archived_readings(spark: SparkSession, archive: str, prefix: str = ARCHIVE_PREFIX) -> DataFrame:
    """Every reading of every archived file, with the key of its file.

    ``archive`` is a folder or an object store's address. Producers use file names
    again, so files that differ only in the time of their archiving are all read.
    """
    folder = archive.replace("s3://", "s3a://", 1).rstrip("/")
    readings = type_sensor_lines(read_landing_lines(spark, f"{folder}/{prefix.rstrip('/')}"))
    return readings.withColumn("archive_key", F.concat(F.lit(prefix), "file_name")).select(*RESTORED)


def restore_sensor_table(spark: SparkSession, archive: str, name: str = "final_sensor") -> DataFrame:
    """Replace the view ``name`` by all archived readings, and return it.

    The readings go to a new folder first. Only when every archived file was read is the
    view pointed there, so readers never see a part, and a failed restore changes nothing.
    """
    folder = run_dir(spark, f"restored-{name}")
    archived_readings(spark, archive).write.parquet(folder)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{folder}`")
    return spark.table(name)
