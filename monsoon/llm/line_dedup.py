"""Removal of repeated passages by overlapping windows of three lines.

Every run of three consecutive lines is hashed. Windows found more than once in
the corpus keep their first occurrence, in order of ``doc_id`` and position;
each later occurrence covers its three lines, and a line goes if any such window
covers it. Copies of a passage within one text are treated alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.llm.common import DOCUMENT_COLUMNS, row_key, settled, table

WIDTH = 3


def _windows(docs: DataFrame) -> DataFrame:
    """One row per window: its 128-bit hash, its document and its first line."""
    lines = F.split("text", "\n", -1)

    def window(i):
        three = [F.get(F.col("lines"), i + k) for k in range(WIDTH)]
        return F.struct(
            F.xxhash64(*three).alias("a"), F.xxhash64(*reversed(three)).alias("b"), i.alias("line")
        )

    # Windows of blank lines only say nothing about a passage.
    starts = F.sequence(F.lit(0), F.size("lines") - WIDTH)
    return (
        docs.select(F.col("doc_id"), row_key().alias("key"), lines.alias("lines"))
        .where(F.size("lines") >= WIDTH)
        .select("doc_id", "key", F.explode(F.transform(starts, window)).alias("w"))
        .select("doc_id", "key", "w.*")
        .where(F.col("a") != F.xxhash64(*[F.lit("")] * WIDTH))
    )


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with later copies of three-line passages cut out of ``text``.

    Adds ``n_lines_removed``. Texts of fewer than three lines and null texts stay
    as they are; rows equal in ``doc_id`` and ``text`` count as one document and
    get the same result. A text that repeats earlier ones entirely becomes empty.
    """
    places = settled(_windows(docs), "line-windows")
    at = F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc"), "key", "line")
    firsts = (
        places.groupBy("a", "b")
        .agg(F.min(at).alias("first"), F.max(at).alias("last"))
        .where("first != last")
        .drop("last")
    )
    covered = (
        places.join(firsts, ["a", "b"])
        .where(at != F.col("first"))
        .groupBy(F.col("key").alias("of"))
        .agg(F.collect_set("line").alias("starts"))
    )
    lines = F.split("text", "\n", -1)
    gone = F.array_distinct(F.flatten(F.transform("starts", lambda s: F.sequence(s, s + WIDTH - 1))))
    # A map gives each line its answer in one pass over the text.
    flags = F.array_sort(gone)
    joined = docs.join(covered, row_key() == F.col("of"), "left").withColumn("_gone", flags)
    kept = F.array_join(
        F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone")),
            lambda i: F.get(F.col("_lines"), i),
        ),
        "\n",
    )
    return (
        joined.withColumn("_lines", lines)
        .withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept))
        .withColumn("n_lines_removed", F.coalesce(F.size("_gone"), F.lit(0)))
        .withColumn("n_lines_removed", F.greatest("n_lines_removed", F.lit(0)))
        .drop("of", "starts", "_gone", "_lines")
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that earlier documents already hold."""
    return without_repeated_lines(table(spark, folder, "documents").select(*DOCUMENT_COLUMNS))


def cleaned(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without repeated passages; texts left empty by it go."""
    out = without_repeated_lines(docs.select(*DOCUMENT_COLUMNS))
    out = out.where("n_lines_removed = 0 or trim(text) != ''")
    return out.withColumn("n_chars", F.length("text").cast("long")).select(*DOCUMENT_COLUMNS)
