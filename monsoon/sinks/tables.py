"""Append-only table sinks: a database over JDBC, a warehouse connector, or files.

A sink only ever appends: existing rows are never updated or removed, so a
key can recur across loads exactly as it would in the target database. The
format and options come from the caller, which keeps connector names,
accounts and secrets out of this package.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monsoon.session import run_dir
from monsoon.storage import exists


@dataclass(frozen=True)
class TableSink:
    """An append-only destination reached through a Spark data source.

    ``format`` is any writable source (``jdbc``, ``parquet``, a warehouse
    connector); ``path`` is used by file formats, ``options`` by the others
    (for JDBC: ``url``, ``dbtable``, ``user``, ``password``, ``driver``,
    ``batchsize``, ``numPartitions``).
    """

    name: str
    format: str = "parquet"
    path: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def append(self, df: DataFrame) -> None:
        writer = df.write.format(self.format).options(**dict(self.options)).mode("append")
        if self.path is not None:
            writer.save(self.path)
        else:
            writer.save()

    def append_load(self, df: DataFrame, load: str) -> None:
        """Append the rows of one load. Repeating it after a crash may repeat rows here."""
        self.append(df)

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        reader = spark.read.format(self.format).options(**dict(self.options))
        if schema is not None and self.format not in ("jdbc",):
            reader = reader.schema(schema)
        return reader.load(self.path) if self.path is not None else reader.load()


def jdbc_sink(name: str, url: str, table: str, properties: Mapping[str, str]) -> TableSink:
    """A database table appended to over JDBC.

    Each task commits its own partition, so a crash inside one append can
    repeat rows of the partitions that had committed: the sink is
    at-least-once, and the load job guards it with a completion marker.
    """
    opts = {"url": url, "dbtable": table, **dict(properties)}
    return TableSink(name=name, format="jdbc", options=opts)


def warehouse_sink(name: str, fmt: str, options: Mapping[str, str], table: str) -> TableSink:
    """A warehouse table appended to through a connector format the caller names."""
    return TableSink(name=name, format=fmt, options={**dict(options), "dbtable": table})


def file_sink(name: str, path: str, fmt: str = "parquet") -> TableSink:
    """A table stored as files, appended to by adding new files."""
    return TableSink(name=name, format=fmt, path=path)


@dataclass(frozen=True)
class LoadPartitions(TableSink):
    """A table stored as files with one partition, ``load``, per load.

    A load is written as its own partition and replaces only what an earlier
    attempt of the same load left there, so a load that is repeated after a
    crash, at whatever point, lands exactly once. Load names must be unique
    within the table.
    """

    def append(self, df: DataFrame) -> None:
        raise TypeError(f"{self.name} takes whole loads: use append_load")

    def append_load(self, df: DataFrame, load: str) -> None:
        (
            df.withColumn("load", F.lit(load))
            .write.format(self.format)
            .partitionBy("load")
            .option("partitionOverwriteMode", "dynamic")
            .mode("overwrite")
            .save(self.path)
        )

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        """All loads, with the load's name as ``load``.

        With a ``schema``, its columns alone, and no rows where no load was written yet.
        """
        if schema is None:
            return super().read(spark)
        schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
        if not exists(self.path):
            return spark.createDataFrame([], schema)
        return super().read(spark, schema).select(*schema.fieldNames())


def load_partitions(name: str, path: str, fmt: str = "parquet") -> LoadPartitions:
    """A table stored as files in which every load lands exactly once."""
    return LoadPartitions(name=name, format=fmt, path=path)


def stored(rows: DataFrame, job: str, name: str) -> DataFrame:
    """``rows`` appended to a table ``name`` in a new folder of the job, and read back."""
    table = file_sink(name, f"{run_dir(rows.sparkSession, job)}/{name}")
    table.append(rows)
    return table.read(rows.sparkSession, rows.schema)
