"""Continuous ingest of sensor CSV files as they land.

The landing folder is read as a stream of new files (each file once; the
checkpoint remembers which were processed, and later changes to a processed
file are not picked up). Each micro-batch is numbered and typed with the batch
rules and committed once under its batch id (a replayed batch is skipped or
rewritten to a fresh folder), so every line appears once in the store.

A folder may hold very many small files, which makes many short micro-batches. Their
lines are therefore numbered and typed in the stream itself, in one pass. Only files
large enough to be read as several splits need those splits counted first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from monsoon.operators.sensors import type_sensor_lines
from monsoon.schemas import SENSOR_READING
from monsoon.sources.landing import (
    CSV_GLOB,
    line_in_file,
    numbered,
    parse_lines,
    with_file_position,
)
from monsoon.streaming.sinks import DEFAULT_TRIGGER, BatchStore, run_until_done, trigger_options

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
OPEN_COST = "spark.sql.files.openCostInBytes"
SMALL_FILE = "128k"
READING = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + SENSOR_READING.fields
)
READING_COLUMNS = [
    "file_name",
    "line_no",
    "Sensor_id",
    "location",
    "timestamp",
    "temp_celsius",
    "humidity_percent",
    "rain_mm",
]


def start_landing_ingest(
    spark: SparkSession,
    landing_dir: str,
    store: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    reader = spark.readStream.format("text").option("pathGlobFilter", CSV_GLOB)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = with_file_position(reader.load(landing_dir)).withColumn("line_no", line_in_file())
    split = F.when(~F.col("_whole"), F.struct("value", "_path", "file_name", "_split"))
    whole_text = F.when(F.col("_whole"), F.col("value"))
    marked = lines.withColumn("split_line", split).withColumn("value", whole_text)
    readings = type_sensor_lines(parse_lines(marked, ["split_line"]), ["split_line"])

    sink = BatchStore(store)
    split_lines = F.count("split_line").alias("split_lines")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        seen = Observation()
        whole = batch.observe(seen, split_lines).where("split_line IS NULL").drop("split_line")
        new = sink.write_batch(whole, batch_id)
        if not new or seen.get["split_lines"]:
            lines = numbered(batch.where("split_line IS NOT NULL").select("split_line.*"))
            sink.write_batch(type_sensor_lines(parse_lines(lines)), batch_id, "-split")

    return (
        readings.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
        .start()
    )


def ingest_landed_files(
    spark: SparkSession,
    landing_dir: str,
    store: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Ingest every file landed so far, then stop.

    Spark's defaults suit large files: it looks up each micro-batch's files with a task
    per file, and counts a small file as 4 MB when it deals files out, so that one task gets
    all the longest. While this runs, the session has settings for many small files.
    """
    cores = spark.sparkContext.defaultParallelism
    before = {name: spark.conf.get(name) for name in (LISTING_TASKS, OPEN_COST)}
    spark.conf.set(LISTING_TASKS, str(min(int(before[LISTING_TASKS]), cores)))
    spark.conf.set(OPEN_COST, SMALL_FILE)
    try:
        run_until_done(
            start_landing_ingest(
                spark, landing_dir, store, checkpoint, None, max_files_per_trigger
            )
        )
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The typed readings ingested so far."""
    return BatchStore(store).read(spark, READING).select(*READING_COLUMNS)
