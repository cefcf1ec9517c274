"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Two fingerprints lie within two bits of each other exactly when some 64-bit value
is within one bit of both. So each distinct fingerprint is sent to itself and to
its 64 one-bit neighbours, and those that meet are linked to the smallest among
them. The work is 65 rows per distinct fingerprint, however many near copies a
group holds; no pairs are formed. Linked groups are then merged into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.llm.common import DOCUMENT_COLUMNS, few_at_once, row_key, settled, table

SHINGLE_WORDS = 3
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit number.

    Words are runs without ASCII white space, A-Z lower-cased. A bit is set if
    it is set in over half of the shingles' XXH64 hashes. Texts shorter than a
    shingle count as one shingle; without words the fingerprint is 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, BLOCK):
        part = words[at : at + BLOCK + shingle_words - 1]
        runs = zip(*(part[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
        hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(42)), dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64
        )
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return few_at_once(docs).withColumn("simhash", simhash("text"))


def _ball(value):
    """A 64-bit value and the 64 values one bit away."""
    flips = F.sequence(F.lit(0), F.lit(63))
    one = F.lit(1).cast("long")
    return F.concat(
        F.array(value),
        F.transform(flips, lambda i: value.bitwiseXOR(F.call_function("shiftleft", one, i))),
    )


def links(prints: DataFrame) -> DataFrame:
    """``(a, b)`` links that connect all distinct ``simhash`` values two or fewer bits apart."""
    meetings = (
        prints.select("simhash", F.explode(_ball(F.col("simhash"))).alias("meet"))
        .groupBy("meet")
        .agg(F.min("simhash").alias("a"), F.max("simhash").alias("z"))
        .where("a != z")
    )
    around = meetings.select("a", F.explode(_ball(F.col("meet"))).alias("simhash")).where("a != simhash")
    return around.join(prints, "simhash").select("a", F.col("simhash").alias("b")).distinct()


def components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``(node, root)`` for every node of ``(a, b)`` edges: the smallest node it can reach.

    Alternates two steps that keep components and turn them into stars: each
    node's larger neighbours, then its smaller ones, are tied to the smallest
    node it knows. Ends when a round changes nothing.
    """
    edges = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v")
    before = None
    for _ in range(max_rounds):
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u != v").distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = settled(small.select("e.*").where("u != v").distinct(), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def grouped(prints: DataFrame) -> DataFrame:
    """Rows of ``doc_id`` and ``simhash`` with ``component_id``, the smallest ``doc_id`` of the group.

    Null and empty texts share fingerprint 0 and are linked like any other. A
    null ``doc_id`` names a group only if the group holds no other id. Groups
    may share such a name; ``root``, the smallest fingerprint, is their own.
    """
    distinct = settled(prints.groupBy("simhash").agg(F.min("doc_id").alias("least")), "simhash")
    roots = components(settled(links(distinct.select("simhash")), "simhash-links"))
    member = distinct.join(roots, F.col("simhash") == F.col("node"), "left").select(
        "simhash", "least", F.coalesce("root", "simhash").alias("root")
    )
    names = member.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(member.join(names, "root").select("simhash", "root", "component_id"), "simhash")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other: fingerprint and group of each."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    prints = settled(with_fingerprints(docs).select("doc_id", "simhash"), "fingerprints")
    return grouped(prints).select(
        "doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id"
    )


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document, by ``doc_id``, of every group of near copies."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    prints = with_fingerprints(docs).select("doc_id", row_key().alias("key"), "simhash")
    groups = grouped(settled(prints, "fingerprints"))
    first = groups.groupBy("root").agg(
        F.min(F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)), "key")).alias("first")
    )
    kept = first.select(F.col("first.key").alias("key")).distinct()
    rows = docs.join(kept, row_key() == F.col("key"), "left_semi")
    return rows.dropDuplicates(["doc_id", "text"])
