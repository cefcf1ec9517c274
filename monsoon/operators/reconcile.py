"""Compare, merge and inspect a target table against its source.

These run over whole tables, so each is written as one shuffle with map-side
partial aggregation: rows repeated many times collapse to a count before they
leave their task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monsoon.operators.dedupe import newest_station_days, repeat_rows


def multiset_difference(
    source: DataFrame, target: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Rows missing from the target and rows in excess there, as multisets.

    Both sides are tagged and counted per distinct row in a single
    aggregation (NULL equal to NULL). A row ``k`` times more often in the
    source than in the target comes out ``k`` times with side ``missing``; the
    reverse gives side ``extra``. An empty result means the two match.
    """
    cols = list(columns)
    tagged = source.select(*cols, F.lit(1).alias("_src"), F.lit(0).alias("_tgt")).unionByName(
        target.select(*cols, F.lit(0).alias("_src"), F.lit(1).alias("_tgt"))
    )
    counted = tagged.groupBy(*cols).agg(
        (F.sum("_src") - F.sum("_tgt")).alias("_diff")
    )
    diff = counted.where(F.col("_diff") != 0).select(
        *cols,
        F.when(F.col("_diff") > 0, F.lit("missing")).otherwise(F.lit("extra")).alias("side"),
        F.abs(F.col("_diff")).alias("_n"),
    )
    return repeat_rows(diff, "_n").drop("_n")


def recurring_keys(
    increment: DataFrame, target: DataFrame, keys: Sequence[str] = ("station_id", "date")
) -> DataFrame:
    """Increment keys that the target already holds, with the target's count and newest time.

    The target is first reduced to one row per key (partial aggregation), so
    the join compares one row per key on each side; keys match exactly and
    NULL matches NULL through null-safe equality.
    """
    keys = list(keys)
    per_key = target.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("target_rows"),
        F.max("loaded_time").alias("target_latest"),
    )
    inc = increment.select(*keys, F.col("loaded_time").alias("increment_loaded_time"))
    t = per_key.alias("t")
    i = inc.alias("i")
    cond = [F.col(f"i.{k}").eqNullSafe(F.col(f"t.{k}")) for k in keys]
    return i.join(t, cond, "inner").select(
        *[F.col(f"i.{k}").alias(k) for k in keys],
        "t.target_rows",
        "t.target_latest",
        "i.increment_loaded_time",
    )


def merge_newest(
    target: DataFrame,
    increment: DataFrame,
    keys: Sequence[str] = ("station_id", "date"),
    target_keys_unique: bool = False,
) -> DataFrame:
    """The target after merging the increment: one newest row per station day.

    Survivors are chosen among all rows of a key from both sides with the
    rule of :func:`newest_station_days`; NULL insert times compete as the
    lowest time. Merging the same increment again changes nothing.

    Only keys the increment touches are re-ranked: target rows of other keys
    pass through an anti-join on the increment's distinct keys (broadcast by
    Spark when that key set is small, as it usually is next to the target),
    so the ranking shuffle carries the increment and the rows it competes
    with. A target filled by plain appends can repeat keys, so by default the
    untouched rows are reduced to one per key as well; a target that is the
    output of an earlier merge already has unique keys
    (``target_keys_unique=True``), and then its untouched rows are passed on
    without any shuffle.
    """
    keys = list(keys)
    touched = increment.select(*keys).distinct()
    cond = [F.col(f"t.{k}").eqNullSafe(F.col(f"k.{k}")) for k in keys]
    t = target.alias("t")
    k = touched.alias("k")
    untouched = t.join(k, cond, "left_anti").select("t.*")
    competing = t.join(k, cond, "left_semi").select("t.*")
    if not target_keys_unique:
        untouched = newest_station_days(untouched)
    return untouched.unionByName(newest_station_days(competing.unionByName(increment)))
