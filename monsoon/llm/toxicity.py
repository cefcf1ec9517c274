"""Toxicity scores from a learned lexicon, matched with one spelling error allowed.

Fitting counts, over labelled documents, in which texts each word occurs, and
keeps those that mark toxic texts. Scoring reads a
whole text, walks a trie of the terms with a Levenshtein automaton (so a
misspelled term is found too), and weighs each hit by the words around it: a
term inside quotation marks or after a verb of reporting counts less than one
aimed at the reader. A logistic model turns the hits into a score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.llm.common import DOCUMENT_COLUMNS, few_at_once, table

LETTERS = re.compile(r"[^\W\d_]+")
# Digits and symbols between letters may stand for letters.
WORD = re.compile(r"[^\W\d_]+(?:[\d*@$#!+]+[^\W\d_]+)*")
QUOTES = "\"“”„«»"
REPORTING = frozenset("said called says wrote quote quoted dit sagte schrieb dijo".split())
ADDRESS = frozenset("you your du dich dein tu toi ton te eres".split())
WINDOW = 5
FUZZY_LENGTH = 5
THRESHOLD = 0.7


def _shortened(word: str) -> list[str]:
    return [word, *[word[:i] + word[i + 1 :] for i in range(len(word))]]


class Trie:
    """Terms as a trie that a Levenshtein automaton of distance one can walk."""

    def __init__(self, terms: dict[str, float]):
        self.root: dict = {}
        for term, weight in terms.items():
            node = self.root
            for ch in term:
                node = node.setdefault(ch, {})
            node[""] = weight
        self.longest = max(map(len, terms), default=0)
        self.shortened = {s for t in terms for s in _shortened(t)}

    def near(self, word: str) -> float:
        """The largest weight of a term at most one edit away; 0 if there is none.

        Words one edit apart are equal once each has lost at most one letter,
        so other words are turned away before the walk.
        """
        if len(word) > self.longest + 1 or self.shortened.isdisjoint(_shortened(word)):
            return 0.0
        best, node = 0.0, self.root
        for i in range(len(word) + 1):
            # The one edit falls here: a letter too few, another letter, or one too many.
            for ch, child in node.items():
                if ch:
                    best = max(best, self._rest(child, word, i), self._rest(child, word, i + 1))
            best = max(best, self._rest(node, word, i + 1))
            if i == len(word):
                return max(best, node.get("", 0.0))
            node = node.get(word[i])
            if node is None:
                return best
        return best

    @staticmethod
    def _rest(node: dict, word: str, start: int) -> float:
        """The weight of the term that ends with ``word`` from ``start`` on; 0 if there is none."""
        if start > len(word):
            return 0.0
        for ch in word[start:]:
            node = node.get(ch)
            if node is None:
                return 0.0
        return node.get("", 0.0)


@dataclass
class Model:
    """Terms with their weights, and the coefficients of the score.

    Of ``words``, those in ``fuzzy`` also match with one spelling error, but
    not as the words in ``known``, which clean texts use in their own right.
    """

    words: dict[str, float]
    fuzzy: dict[str, float]
    known: frozenset[str] = frozenset()
    coefficients: tuple[float, ...] = ()
    memo: dict[str, tuple[float, bool]] = field(default_factory=dict, repr=False)
    trie: Trie | None = field(default=None, repr=False)

    def weight(self, word: str) -> tuple[float, bool]:
        """``(weight, misspelled)`` of one lower-case word."""
        found = self.memo.get(word)
        if found is None:
            if self.trie is None:
                self.trie = Trie(self.fuzzy)
            exact = self.words.get(word, 0.0)
            if not exact and not word.isalpha():
                exact = max(self.words.get(part, 0.0) for part in LETTERS.findall(word))
            found = (exact, False)
            if not exact and word not in self.known:
                found = (0.8 * self.trie.near(word), True)
            if len(self.memo) > 100_000:
                self.memo.clear()
            self.memo[word] = found
        return found

    def features(self, text: str | None) -> tuple[list[float], list[str]]:
        """The inputs of the score, and the misspelled terms found."""
        lower = (text or "").lower()
        words = WORD.findall(lower)
        hits = {w: h for w in set(words) if (h := self.weight(w))[0]}
        if not hits:
            return [0.0, 0.0, 0.0, 0.0, math.log1p(len(words))], []
        total = Counter()
        place = quotes = at = 0
        for m in WORD.finditer(lower):
            word = m.group()
            if word in hits:
                quotes += sum(lower.count(q, at, m.start()) for q in QUOTES)
                at = m.start()
                around = words[max(0, place - WINDOW) : place + WINDOW + 1]
                factor = 1.0
                if quotes % 2 or not REPORTING.isdisjoint(around):
                    factor = 0.5
                elif not ADDRESS.isdisjoint(around):
                    factor = 1.2
                total[word] += factor * hits[word][0]
            place += 1
        best = sorted((min(v, 1.2 * hits[w][0]) for w, v in total.items()), reverse=True)
        mass = sum(total.values())
        return [
            best[0],
            sum(best[:3]),
            math.log1p(mass),
            100 * mass / (len(words) + 20),
            math.log1p(len(words)),
        ], [w for w, h in hits.items() if h[1]]

    def score(self, text: str | None) -> float:
        inputs = [1.0, *self.features(text)[0]]
        z = sum(a * b for a, b in zip(self.coefficients, inputs, strict=True))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def _terms(text):
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)"), F.lit(1)))


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Newton steps for an L2-regularised logistic regression."""
    x = np.hstack([np.ones((len(x), 1)), x])
    b = np.zeros(x.shape[1])
    ridge = np.eye(x.shape[1]) * 0.1
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        h = (x * (p * (1 - p))[:, None]).T @ x + ridge
        b += np.linalg.solve(h, x.T @ (y - p) - ridge @ b)
    return b


def fit(labelled: DataFrame, max_rows: int = 20_000) -> Model:
    """Learn a model from rows of ``text`` and ``toxic`` (0 or 1; other rows are ignored).

    At most about ``max_rows`` rows are used, drawn by a hash of the text; that bounds
    the model, not what it is applied to. Half of the rows choose the terms and the other half set the
    coefficients. Without both labels in the rows every text scores 0.
    """
    rows = few_at_once(labelled).where("toxic in (0, 1) and text is not null").select("text", "toxic")
    n = rows.count()
    part = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1_000_000))
    rows = rows.where(part < int(1_000_000 * min(1.0, max_rows / max(n, 1))) + 1)
    rows = rows.withColumn("half", F.pmod(F.xxhash64("text"), F.lit(2)))
    sizes = {r.toxic: r.n for r in rows.where("half = 0").groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return Model({}, {}, coefficients=(-30.0, 0, 0, 0, 0, 0))
    counts = (
        rows.where("half = 0")
        .select("toxic", F.explode(_terms(F.col("text"))).alias("term"))
        .groupBy("term")
        .agg(F.sum("toxic").alias("pos"), F.sum(1 - F.col("toxic")).alias("neg"))
        .withColumn("odds", F.log((F.col("pos") + 0.2) / sizes[1] / ((F.col("neg") + 0.5) / sizes[0])))
        .where("pos >= 3 and odds > 1.6")
        .collect()
    )
    words = {r.term: r.odds for r in counts}
    fuzzy = {term: odds for term, odds in words.items() if len(term) >= FUZZY_LENGTH}
    near = Model(words, fuzzy)

    def similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"word": sorted({w for t in b["text"] for w in near.features(t)[1]})}, dtype=object)

    used = rows.where("half = 0 and toxic = 0").select("text").mapInPandas(similar, "word string").distinct().collect()
    known = frozenset(r.word for r in used)
    model = Model(words, fuzzy, known)

    def inputs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [model.features(t) for t in b["text"]]
            yield pd.DataFrame({"toxic": b["toxic"], "x": [f[0] for f in found], "near": [f[1] for f in found]})

    seen = (
        rows.where("half = 1").select("text", F.col("toxic").cast("int").alias("toxic"))
        .mapInPandas(inputs, "toxic int, x array<double>, near array<string>")
        .toPandas()
    )
    if seen["toxic"].nunique() < 2:
        return Model({}, {}, coefficients=(-30.0, 0, 0, 0, 0, 0))
    clean = seen["toxic"] == 0
    coefficients = _logistic(np.array(seen["x"].tolist()), seen["toxic"].to_numpy(float))
    known |= {w for ws in seen["near"][clean] for w in ws}
    return Model(words, fuzzy, known, tuple(map(float, coefficients)))


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) of each whole text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = shared.value
        for texts in batches:
            yield pd.Series([own.score(t) for t in texts], dtype="float64")

    return few_at_once(docs).withColumn("toxicity", score("text"))


def held_out():
    """Whether a document is kept from training: a third of all ids, by checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def trained(spark: SparkSession, folder: str) -> Model:
    """The model fitted on the labelled documents that are not held out."""
    labels = table(spark, folder, "labels").select("doc_id", "toxic").where("toxic is not null").distinct()
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return fit(docs.where(~held_out()).join(labels, "doc_id"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic is each document: one score and decision per row of ``documents``."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return scored(docs, trained(spark, folder)).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents whose score stays below the threshold."""
    kept = scored(docs.select(*DOCUMENT_COLUMNS), trained(spark, folder))
    return kept.where(F.col("toxicity") < THRESHOLD).drop("toxicity")
