"""How far landed files were loaded.

The producer keeps appending to its files, and originals may stay in the landing
folder, so a load has to know which lines earlier loads took. The ledger is a table
with one partition per load; each load notes the files it took lines from. A load
that is repeated replaces its own notes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.sinks.tables import load_partitions

ENTRY = "file_name string, lines int, n_bytes bigint, archived boolean, load int"


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The newest entry of each file: lines taken, size when listed, whether it is archived."""
    entries = load_partitions("ledger", path).read(spark, ENTRY)
    newest = F.max_by(F.struct("lines", "n_bytes", "archived"), "load").alias("entry")
    return entries.groupBy("file_name").agg(newest).select("file_name", "entry.*")


def next_load(spark: SparkSession, path: str) -> int:
    """The number of the load after the last one noted, from 1."""
    last = load_partitions("ledger", path).read(spark, ENTRY).agg(F.max("load")).first()[0]
    return (last or 0) + 1


def note_load(entries: DataFrame, path: str, load: int) -> None:
    """Note what load number ``load`` took: ``file_name, lines, n_bytes, archived``."""
    load_partitions("ledger", path).append_load(
        entries.select("file_name", "lines", "n_bytes", "archived"), str(load)
    )


def waiting_files(listed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Listed files that changed since the load that last took lines, or are not archived yet."""
    known = ledger.select("file_name", F.col("n_bytes").alias("known_bytes"), "archived")
    changed = ~F.col("n_bytes").eqNullSafe(F.col("known_bytes"))
    open_ = ~F.coalesce("archived", F.lit(False))
    return listed.join(known, "file_name", "left").where(changed | open_).drop("known_bytes", "archived")


def lines_taken(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """``file_name, lines``: how far each file is loaded once ``lines`` are.

    Files without new lines keep their earlier count. ``lines`` needs ``file_name``
    and ``line_no``, header lines included.
    """
    new = lines.groupBy("file_name").agg(F.max("line_no").alias("lines"))
    return new.unionByName(ledger.select("file_name", "lines")).groupBy("file_name").agg(
        F.max("lines").alias("lines")
    )
