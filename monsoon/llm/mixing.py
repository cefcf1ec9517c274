"""Mixing documents so that expected tokens per domain meet target shares.

A naive-Bayes classifier over hashed words, fitted on labelled rows, gives each
text a posterior over domains, so a text in two languages counts towards both.
Projected gradient steps then fit one nonnegative rate per document by least squares.
Each domain's error is scaled by the inverse of how strongly the rates move the domains,
so small domains come as close to their targets as large ones.
A step needs only the current totals per domain, and a document's rate follows from
the errors of the steps so far; no rate is stored and no document leaves its task.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.llm.common import DOCUMENT_COLUMNS, few_at_once, settled, table

BUCKETS = 1 << 14
SMOOTHING = 0.7
# Steps without real progress after which targets count as out of reach.
PATIENCE = 5
# How often targets may grow by a tenth to make room for documents held at the floor.
MOST_GROWTH = 8


@dataclass
class DomainModel:
    """Log probabilities of hashed words per domain, rows in the order of ``domains``."""

    domains: list[str]
    weights: np.ndarray

    def counts(self, text: str | None) -> tuple[np.ndarray, int]:
        """Expected words per domain, from the posterior of each line, and the word count."""
        from xxhash import xxh32_intdigest

        total, n = np.zeros(len(self.domains)), 0
        for line in (text or "").split("\n"):
            words = line.encode("utf-8", "surrogatepass").lower().split()
            if not words:
                continue
            at = np.fromiter(map(xxh32_intdigest, words), dtype=np.int64, count=len(words)) % BUCKETS
            z = self.weights[:, at].sum(axis=1)
            p = np.exp(z - z.max())
            total += p / p.sum() * len(words)
            n += len(words)
        return total, n


def fit_domains(labelled: DataFrame, max_rows: int = 10_000) -> DomainModel:
    """Learn from rows of ``text`` and ``domain``; about ``max_rows`` of them, by a hash, are used."""
    from xxhash import xxh32_intdigest

    rows = few_at_once(labelled).where("text is not null and domain is not null").select("text", "domain")
    share = int(1_000_000 * min(1.0, max_rows / max(rows.count(), 1))) + 1
    rows = rows.where(F.pmod(F.xxhash64("text", F.lit("domains")), F.lit(1_000_000)) < share)

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for b in batches:
            for text, domain in zip(b["text"], b["domain"]):
                own = sums.setdefault(domain, np.zeros(BUCKETS))
                words = text.encode("utf-8", "surrogatepass").lower().split()
                np.add.at(own, [xxh32_intdigest(w) % BUCKETS for w in words] or [0], 1)
        for domain, own in sums.items():
            at = np.flatnonzero(own)
            yield pd.DataFrame({"domain": domain, "bucket": at, "n": own[at]})

    found = (
        rows.mapInPandas(tally, "domain string, bucket int, n double")
        .groupBy("domain", "bucket").agg(F.sum("n").alias("n")).toPandas()
    )
    domains = sorted(found["domain"].unique()) or ["all"]
    n = np.full((len(domains), BUCKETS), 0.5)
    for domain, part in found.groupby("domain"):
        n[domains.index(domain), part["bucket"]] += part["n"]
    return DomainModel(domains, np.log(n / n.sum(axis=1, keepdims=True)))


def with_domains(docs: DataFrame, model: DomainModel) -> DataFrame:
    """``docs`` with ``n_tokens`` (words) and ``posterior``, its expected share per domain."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("n_tokens long, posterior array<double>")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [shared.value.counts(t) for t in texts]
            yield pd.DataFrame(
                {"n_tokens": [n for _, n in found], "posterior": [p / max(n, 1) for p, n in found]}
            )

    return few_at_once(docs).withColumn("_m", measure("text")).select(*docs.columns, "_m.n_tokens", "_m.posterior")


def _rates(posterior: np.ndarray, steps: np.ndarray, floor: float) -> np.ndarray:
    rate = np.ones(len(posterior))
    for step in steps:
        rate = np.maximum(floor, rate - posterior @ step)
    return rate


def fit_rates(
    measured: DataFrame, shares: np.ndarray | None = None, floor: float = 0.0, tolerance: float = 0.005
) -> tuple[np.ndarray, np.ndarray]:
    """The gradient steps whose rates bring the domain totals to ``shares``, and the targets.

    Without ``shares`` the natural ones are evened out by the power ``SMOOTHING``.
    The targets are scaled so that the most plentiful domain keeps its size, or more
    where documents that may not go below ``floor`` need it. Steps go on until every
    domain is within ``tolerance`` of its target. Given ``shares`` that no rates
    meet raise a ValueError; for the natural ones a warning tells what is reached.
    """
    asked = shares is not None
    k = range(len(measured.select("posterior").first()[0]) if not measured.isEmpty() else 0)
    if not k:
        return np.zeros((0, 0)), np.zeros(0)

    def tried(steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The domain totals under ``steps``, and how strongly rates above the floor move them."""

        def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total, moved = np.zeros(len(k)), np.zeros((len(k), len(k)))
            for b in batches:
                if len(b):
                    p, n = np.stack(b["posterior"].to_numpy()), b["n_tokens"].to_numpy()
                    rate = _rates(p, steps, floor)
                    total += (rate * n) @ p
                    free = (rate > floor) | (len(steps) == 0)
                    moved += (p[free] * n[free, None]).T @ p[free]
            found = np.concatenate([total, moved.ravel()])
            yield pd.DataFrame({"i": range(len(found)), "total": found})

        found = measured.select("n_tokens", "posterior").mapInPandas(weigh, "i int, total double")
        sums = np.array([r.t for r in found.groupBy("i").agg(F.sum("total").alias("t")).orderBy("i").collect()])
        return sums[: len(k)], sums[len(k) :].reshape(len(k), -1)

    steps = np.zeros((0, len(k)))
    start, moved = tried(steps)
    if not start.sum():
        return steps, start
    if shares is None:
        shares = start**SMOOTHING / (start**SMOOTHING).sum()
    targets = shares * np.max(start[shares > 0] / shares[shares > 0])
    safe = np.linalg.pinv(moved, hermitian=True)
    totals, trial, grown = start, steps, 0
    best = mark = np.inf
    while True:
        if (np.abs(totals - targets) <= tolerance * np.where(targets > 0, targets, targets.sum())).all():
            return trial, targets
        error = float((totals - targets) @ safe @ (totals - targets))
        if error < best:
            # Documents held at the floor no longer help; the others take the whole step.
            best, steps, reached, pull = error, trial, totals, np.linalg.pinv(moved, rcond=1e-6, hermitian=True)
            slow = 0 if error < 0.8 * mark else slow + 1
            mark = mark if slow else error
        else:
            # Too long a step; this one never raises the error.
            pull, slow = safe, slow + 1
        if slow >= PATIENCE and floor and grown < MOST_GROWTH:
            targets, grown, slow, pull = targets * 1.1, grown + 1, 0, safe
            gap = reached - targets
            best = mark = float(gap @ safe @ gap)
        elif slow >= PATIENCE:
            missed = f"no rates meet the domain targets {targets.round().tolist()}; reached {reached.round().tolist()}"
            if asked:
                raise ValueError(missed)
            warnings.warn(missed, stacklevel=2)
            return steps, targets
        trial = np.vstack([steps, pull @ (reached - targets)])
        totals, moved = tried(trial)


def with_rates(measured: DataFrame, steps: np.ndarray, floor: float = 0.0) -> DataFrame:
    """``measured`` with ``rate``: how many times each document is to be seen."""

    @F.pandas_udf("double")
    def rate(posterior: pd.Series) -> pd.Series:
        if not len(posterior):
            return pd.Series(dtype="float64")
        return pd.Series(_rates(np.stack(posterior.to_numpy()), steps, floor))

    return measured.withColumn("rate", rate("posterior"))


def language_domains(spark: SparkSession, folder: str) -> DomainModel:
    """Domains are the languages of the documents that have labels."""
    labels = table(spark, folder, "labels").select("doc_id").distinct()
    docs = table(spark, folder, "documents").select("doc_id", "text", F.col("lang").alias("domain"))
    return fit_domains(docs.join(labels, "doc_id", "left_semi"))


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to show each document so that languages meet their target shares."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    measured = settled(with_domains(docs, language_domains(spark, folder)).drop("text"), "domains")
    steps, _ = fit_rates(measured)
    return with_rates(measured, steps)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents, each repeated by its rate; every document stays at least once.

    A rate's fraction is decided by a hash of the document, so reruns agree.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = language_domains(spark, folder)
    measured = settled(with_domains(docs.select("doc_id", "text"), model).drop("text"), "domains")
    steps, _ = fit_rates(measured, floor=1.0)
    rated = with_rates(with_domains(docs, model), steps, floor=1.0)
    chance = F.pmod(F.xxhash64("doc_id", "text", F.lit("copies")), F.lit(1_000_000)) / 1_000_000
    copies = F.floor(F.col("rate") + chance).cast("int")
    return rated.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.greatest(copies, F.lit(1))))).select(*DOCUMENT_COLUMNS)
