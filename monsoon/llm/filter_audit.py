"""Audit of how document filters interact when they run one after another.

Which filter gets the credit for a removal depends on the order in which filters
run. A document leaves at the first step whose filter it fails, so for a matrix of
failure masks (0 where a filter is failed, infinite elsewhere) and a matrix of each
order's filter positions, the min-plus product holds the removal step of every kind
of document under every order. Documents are first counted per part and failure mask;
those few counts are then scattered to their removal steps, for all orders at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from string import ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monsoon.llm.common import table

WORD = r"[^\x20\x09-\x0D]++"
AUDIT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def removal_steps(filters: int) -> tuple[np.ndarray, np.ndarray]:
    """(steps, orders): the 1-based step at which each failure mask leaves in each order.

    ``steps[mask, order]`` is infinite for the empty mask; bit i of a mask stands
    for filter i, and ``orders[order]`` lists the filters from first to last.
    """
    orders = np.array(list(permutations(range(filters))))
    positions = np.argsort(orders, axis=1) + 1.0
    failed = np.arange(1 << filters)[:, None] >> np.arange(filters) & 1
    masks = np.where(failed == 1, 0.0, np.inf)
    steps = np.full((len(masks), len(orders)), np.inf)
    for f in range(filters):
        np.minimum(steps, masks[:, f, None] + positions[:, f], out=steps)
    return steps, orders


def audited(counts: DataFrame, filters: int) -> DataFrame:
    """One row per part, filter order and step, from documents counted per failure mask.

    ``counts`` has ``part``, ``mask`` and the long columns ``docs``, ``good`` and
    ``toxic``; other columns are ignored, and repeated rows add up. Filters are named
    A, B, C and so on, from the lowest bit up. A part's rows number ``filters`` times
    the factorial of ``filters``, so up to six filters are practical. No parts, no rows.
    """
    masks = range(1 << filters)
    per_part = counts.groupBy("part").agg(
        *(
            F.array(*(F.coalesce(F.sum(F.when(F.col("mask") == m, F.col(c))), F.lit(0)) for m in masks)).alias(c)
            for c in ("docs", "good", "toxic")
        )
    )

    def audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        steps, orders = removal_steps(filters)
        names = ["".join(ascii_uppercase[f] for f in order) for order in orders]
        every = np.arange(len(orders))
        fails = np.arange(1 << filters)[:, None] >> np.arange(filters) & 1
        for batch in batches:
            for part, *weights in batch[["part", "docs", "good", "toxic"]].itertuples(index=False):
                weights = np.array([list(w) for w in weights], dtype=np.int64)
                removed = np.zeros((3, len(orders), filters), dtype=np.int64)
                for mask in range(1, 1 << filters):
                    removed[:, every, steps[mask].astype(int) - 1] += weights[:, mask, None]
                docs = weights[0]
                failing = (docs @ fails)[orders]
                alone = docs[1 << np.arange(filters)]
                credit = np.zeros(filters, dtype=np.int64)
                np.add.at(credit, orders, removed[0])
                yield pd.DataFrame(
                    {
                        "part": part,
                        "filter_order": np.repeat(names, filters),
                        "step": np.tile(np.arange(1, filters + 1, dtype=np.int32), len(orders)),
                        "kept": (docs.sum() - removed[0].cumsum(axis=1)).ravel(),
                        "removed": removed[0].ravel(),
                        "redundant": (failing - removed[0]).ravel(),
                        "unique_fails": alone[orders].ravel(),
                        "good_lost": removed[1].ravel(),
                        "toxic_lost": removed[2].ravel(),
                        "shapley": credit[orders].ravel(),
                    }
                )

    return per_part.mapInPandas(audit, AUDIT)


def failure_mask(text: Column) -> Column:
    """Bits of the filters that a text fails by itself; a null text counts as empty.

    1: under 200 words. 2: fewer than half of the words distinct. 4: over one character
    in fifty a capital from A to Z. 8: any of the characters ``#$%&*|``.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]++", ""))
    return (
        F.when(F.size(words) < 200, 1).otherwise(0)
        + F.when(100 * F.size(F.array_distinct(words)) < 50 * F.size(words), 2).otherwise(0)
        + F.when(100 * capitals > 2 * F.length(text), 4).otherwise(0)
        + F.when(text.rlike("[#$%&*|]"), 8).otherwise(0)
    )


def failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted per source and failure mask: ``part, mask, docs, good, toxic``.

    To the filters of ``failure_mask`` comes a fifth, bit 16: the text equals that of a
    smaller ``doc_id`` anywhere in the table. A null text is an empty one, a null source
    the part ''. A null id is no smaller than any and has none below it; rows that share
    an id and a text are no copies of each other. Documents without a label are neither
    good nor toxic; of several labels, any 1 counts. Other columns are ignored.

    Texts are compared by SHA-256. Equal texts are counted before they meet, so a text
    with very many copies reaches its task as a few rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("part"),
        failure_mask(F.col("text")).alias("mask"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    labels = labels.groupBy("doc_id").agg(
        F.coalesce(F.max((F.col("quality") == 1).cast("int")), F.lit(0)).alias("good"),
        F.coalesce(F.max((F.col("toxic") == 1).cast("int")), F.lit(0)).alias("toxic"),
    )
    kind = ["digest", "part", "mask", "good", "toxic"]
    ids = rows.join(labels, "doc_id", "left").fillna(0, ["good", "toxic"])
    ids = ids.groupBy("doc_id", *kind).agg(F.count("*").alias("n"))
    known = F.col("doc_id").isNotNull()
    kinds = ids.groupBy(*kind).agg(
        F.sum("n").alias("n"),
        F.sum(F.when(~known, F.col("n")).otherwise(0)).alias("unknown"),
        F.min(F.when(known, F.struct("doc_id", "n"))).alias("first"),
    )
    least = F.min("first.doc_id").over(Window.partitionBy("digest"))
    originals = F.col("unknown") + F.when(F.col("first.doc_id") == F.col("least"), F.col("first.n")).otherwise(0)
    split = kinds.withColumn("least", least).select(
        "part",
        "good",
        "toxic",
        F.explode(
            F.array(
                F.struct("mask", originals.alias("n")),
                F.struct((F.col("mask") + 16).alias("mask"), (F.col("n") - originals).alias("n")),
            )
        ).alias("of"),
    )
    n = F.col("of.n")
    return split.groupBy("part", "of.mask").agg(
        F.sum(n).alias("docs"),
        F.sum(n * F.col("good")).alias("good"),
        F.sum(n * F.col("toxic")).alias("toxic"),
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five document filters removes, per source, at each step of all 120 orders."""
    return audited(failures(table(spark, folder, "documents"), table(spark, folder, "labels")), 5)
