"""Quality filter by robust multivariate outliers within each language and source.

Each text gets counts of words, symbols and repetitions. For every language and
source a centre and a covariance are estimated from the most concentrated three
quarters of its documents (minimum covariance determinant, by concentration steps),
and documents far from the centre by Mahalanobis distance are rejected. The steps
are aggregates over a table of four numbers per document; groups of any size are
reduced where they lie.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.llm.common import few_at_once, settled, table

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = ["word_length", "symbols", "dup_lines", "repeats"]
# Spread that chance alone gives texts of about 100 words; smaller differences mean nothing.
LEAST_SPREAD = [0.25, 0.05, 0.15, 0.1]
CONCENTRATED = 0.75
STEPS = 5
# Squared distance that one normal document in a thousand exceeds, in four dimensions.
CUTOFF = 18.47
# Median squared distance of normal data in four dimensions.
MEDIAN = 3.357


def text_counts(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of one text; null has no words."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = Counter(x for x in data.split(b"\n") if x.strip())
    runs = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(runs)) < len(runs):
        often, end = Counter(runs), 0
        for i, run in enumerate(runs):
            if often[run] > 1:
                repeated += i + 3 - max(i, end)
                end = i + 3
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        lines.total() - len(lines),
        repeated,
    )


def counted(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source``, the counts and the features of each document."""

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([text_counts(t) for t in texts], columns=COUNTS)

    words = F.greatest("n_words", F.lit(1))
    return (
        few_at_once(docs).select("doc_id", "lang", "source", counts("text").alias("c"))
        .select("doc_id", "lang", "source", "c.*")
        .withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
        .withColumn("word_length", F.col("word_chars") / words)
        .withColumn("symbols", F.sqrt(F.col("n_symbols") / words))
        .withColumn("dup_lines", F.sqrt(10 * F.col("n_dup_lines") / words))
        .withColumn("repeats", F.sqrt(F.col("n_repeat_words") / words))
    )


def _distance():
    gaps = [F.col(f) - F.get("centre", F.lit(i)) for i, f in enumerate(FEATURES)]
    n = len(gaps)
    terms = [gaps[i] * gaps[j] * F.get("inverse", F.lit(i * n + j)) for i in range(n) for j in range(n)]
    return sum(terms[1:], terms[0])


def _inverted(moments: DataFrame) -> DataFrame:
    """Centre and inverse covariance of each group from its sums of products."""

    def invert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        floor = np.diag(np.square(LEAST_SPREAD))
        for b in batches:
            inverse = [np.linalg.inv(np.reshape(c, floor.shape) + floor).ravel() for c in b["cov"]]
            yield b[["lang", "source", "centre"]].assign(inverse=inverse)

    return moments.mapInPandas(invert, "lang string, source string, centre array<double>, inverse array<double>")


def judged(stats: DataFrame) -> DataFrame:
    """``stats`` with ``distance`` (squared) and ``kept``.

    A null language or source forms a group of its own. Documents that fail the
    base rule are rejected and take no part in the estimates; a group with no
    others has no estimate and no one to keep.
    """
    group = [F.coalesce(c, F.lit("\0")).alias(c) for c in ("lang", "source")]
    sound = stats.where("not base_failed").select(*group, *FEATURES)
    floors = np.diag(1 / np.square(LEAST_SPREAD)).ravel().tolist()
    state = sound.groupBy("lang", "source").agg(
        F.array(*[F.percentile_approx(f, 0.5) for f in FEATURES]).alias("centre")
    ).withColumn("inverse", F.array(*map(F.lit, floors)))
    state = settled(state, "outlier-state")
    for _ in range(STEPS):
        far = sound.join(state, ["lang", "source"]).withColumn("d", _distance())
        bound = far.groupBy("lang", "source").agg(F.percentile_approx("d", CONCENTRATED, 1000).alias("bound"))
        core = far.join(bound, ["lang", "source"]).where("d <= bound")
        moments = core.groupBy("lang", "source").agg(
            F.array(*[F.avg(f) for f in FEATURES]).alias("centre"),
            F.array(*[F.covar_pop(a, b) for a in FEATURES for b in FEATURES]).alias("cov"),
        )
        state = settled(_inverted(moments), "outlier-state")
    # The core understates the spread; scale so that the median distance is that of normal data.
    scale = sound.join(state, ["lang", "source"]).groupBy("lang", "source").agg(
        F.greatest(F.percentile_approx(_distance(), 0.5, 1000) / MEDIAN, F.lit(1.0)).alias("scale")
    )
    final = state.join(scale, ["lang", "source"]).withColumnsRenamed({"lang": "_lang", "source": "_source"})
    same = (F.coalesce("lang", F.lit("\0")) == F.col("_lang")) & (F.coalesce("source", F.lit("\0")) == F.col("_source"))
    return (
        stats.join(final, same, "left")
        .withColumn("distance", _distance() / F.col("scale"))
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= CUTOFF, F.lit(False)))
        .drop("_lang", "_source", "centre", "inverse", "scale")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents look like the rest of their language and source."""
    stats = settled(counted(table(spark, folder, "documents")), "text-counts")
    return judged(stats).select("doc_id", *COUNTS, "base_failed", "kept", "distance")
