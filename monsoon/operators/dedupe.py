"""Deduplication operators.

All of them reduce before the shuffle: ``row_number() == 1`` plans a partial
``WindowGroupLimit`` on the map side, and ``min``/``max`` of a struct is a
partial aggregate. A key that holds a large share of the rows therefore
reaches the reducer as at most one row per map task, never as one huge group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monsoon.schemas import STATION_KEY


def keep_greatest(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """One row per key: the greatest by ``order``, NULL lowest, compared left to right.

    Keys are compared exactly (case and spaces matter) and NULL equals NULL.
    Rows equal in every ordering column are interchangeable only if they are
    exact copies, so callers order on every non-key column.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


STATION_SURVIVOR_ORDER = [
    "loaded_time",
    "min_temp",
    "max_temp",
    "avg_humidity",
    "precipitation_mm",
]


def newest_station_days(df: DataFrame) -> DataFrame:
    """One row per exact ``(station_id, date)``: the newest insert wins.

    Ties on ``loaded_time`` go to the greatest ``min_temp``, then ``max_temp``,
    ``avg_humidity`` and ``precipitation_mm``; NULL is lowest everywhere. The
    survivor is therefore the same on every run, and applying the operator
    twice changes nothing.
    """
    return keep_greatest(df, STATION_KEY, STATION_SURVIVOR_ORDER)


def first_copy(
    df: DataFrame, columns: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """One row per group of rows equal in ``columns``: the least by ``order``.

    Grouping treats NULL as equal to NULL. The pick is a partial ``min`` of a
    struct, so repeated rows collapse on the map side before the shuffle.
    """
    cols = list(columns)
    picked = df.groupBy(*cols).agg(F.min(F.struct(*order)).alias("_first"))
    return picked.select(*[F.col(f"_first.{c}").alias(c) for c in order], *cols)


def exact_copies(df: DataFrame, count_column: str = "copies") -> DataFrame:
    """Groups of rows equal in every column (NULL equal to NULL) seen twice or more."""
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias(count_column))
        .where(F.col(count_column) >= 2)
    )


def repeat_rows(df: DataFrame, times: Column | str) -> DataFrame:
    """Each row repeated ``times`` times (rows with ``times <= 0`` vanish).

    Rows are generated lazily per input row, so a large multiplicity streams
    out of one task without being collected.
    """
    n = F.col(times) if isinstance(times, str) else times
    return df.where(n > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), n))).drop("_copy")
