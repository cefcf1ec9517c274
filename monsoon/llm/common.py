"""Table access and intermediate results shared by the corpus operators."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.session import run_dir

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


# Rows handed to a Python worker at a time where rows hold whole texts.
TEXTS_AT_ONCE = 256


def few_at_once(docs: DataFrame) -> DataFrame:
    """``docs`` as it is, in a session that hands Python workers few rows at a time.

    Texts may be very long, and a worker holds a whole batch of them. A smaller
    setting of the session stays.
    """
    conf, key = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(key)) <= TEXTS_AT_ONCE:
        conf.set(key, str(TEXTS_AT_ONCE))
    return docs


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def settled(df: DataFrame, job: str, **options: str) -> DataFrame:
    """``df`` written once to the shared folder, with these Parquet options, and read back.

    Later steps then start from files that outlive any executor, and nothing
    before this point is computed again.
    """
    path = run_dir(df.sparkSession, job)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key():
    """A document's identity by content: rows equal in id and text share it."""
    return F.xxhash64(F.col("doc_id"), F.col("text"))


def names(schema: str) -> list[str]:
    """Column names of a schema written as ``name type, name type``."""
    return [column.split()[0] for column in schema.split(", ")]


def rows_of(rows: list[tuple], schema: str) -> pd.DataFrame:
    """Rows for Spark as they are: whole numbers keep all digits beside nulls."""
    return pd.DataFrame(rows, columns=names(schema), dtype=object)


def bytes_by_sign() -> dict[str, int]:
    """The byte behind each character in which byte-level vocabularies are written.

    Printable Latin-1 bytes stand for themselves, the others for the characters from 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [n for n in range(256) if n not in shown]
    return {chr(n): n for n in shown} | {chr(256 + i): n for i, n in enumerate(hidden)}
