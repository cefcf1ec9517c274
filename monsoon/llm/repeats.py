"""Removal of every byte that lies in a long string found more than once.

The strings of 200 bytes that start at neighbouring bytes of a text mostly share their
least substring: the one of 32 bytes with the least hash. Such neighbours form a run, and
equal strings lie at the same place around equal least substrings. So a run can hold a
repeated string only if its least substring occurs elsewhere; if all its bytes do, every
string in it is repeated. Runs that share the one but not the other, as at both ends of a
repeated passage, are cut into shorter runs, which are judged alike by the bytes common to
their strings and by all their bytes, and at last into single strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.llm.common import few_at_once, settled, table

LENGTH = 200
GRAM = 32
STEP = 16  # strings in a run at the second look; at the third, each is alone
BLOCK = 1 << 20  # strings of a text that a worker looks at together, at most
PLACES = 2 * BLOCK - 1
# Rows that a worker gathers before it hands them on.
BLOCK_ROWS = 500_000
BASE = 0x9E3779B97F4A7C15


@lru_cache(1)
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number for each byte; powers of the base and of its inverse modulo 2**64."""
    up, down = np.full((2, PLACES), 1, dtype=np.uint64)
    up[1:], down[1:] = BASE, pow(BASE, -1, 1 << 64)
    return np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64), np.cumprod(up), np.cumprod(down)


class Block:
    """Bytes whose substrings can be hashed at once, wherever they start and end."""

    def __init__(self, data: bytes):
        values, up, self.down = _powers()
        self.size = len(data)
        self.sums = np.zeros(self.size + 1, dtype=np.uint64)
        np.cumsum(values[np.frombuffer(data, np.uint8)] * up[: self.size], out=self.sums[1:])

    def hashes(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        h = (self.sums[ends] - self.sums[starts]) * self.down[starts]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(29))

    def runs(self, length: int) -> tuple[np.ndarray, ...]:
        """The columns of ``RUNS`` but the key, for all strings of ``length`` bytes."""
        n = self.size - GRAM + 1
        grams = self.hashes(slice(0, n), slice(GRAM, None))
        # The last of equal ones is the least: its place, counted from the end, is in the lower bits.
        places = np.uint64(PLACES)
        low, width, step = (grams & ~places) | (places - np.arange(n, dtype=np.uint64)), length - GRAM + 1, 1
        while 2 * step <= width:
            low, step = np.minimum(low[:-step], low[step:]), 2 * step
        low = np.minimum(low[: len(low) - (width - step)], low[width - step :])
        at = np.flatnonzero(np.append(True, low[1:] != low[:-1]))
        size = np.diff(at, append=len(low))
        least = (places - (low[at] & places)).astype(np.int64)
        return at, size, least - at, grams[least].view(np.int64), self.hashes(at, at + size + length - 1).view(np.int64)

    def shorter(self, at: np.ndarray, size: np.ndarray, before: np.ndarray, step: int, length: int):
        """These runs cut wherever the distance to the least substring is a multiple of ``step``."""
        starts = np.repeat(at, size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        least = np.repeat(at + before, size)
        part = (least - starts) // step
        first = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (least[1:] != least[:-1]))[: len(part)])
        size, at, least, part = np.diff(first, append=len(part)), starts[first], least[first], part[first]
        # All strings at these distances, whether in the run or not, as far as the block reaches.
        final = least - part * step
        initial = final - step + 1
        low, high = np.maximum(initial, 0), np.minimum(final, self.size - length)
        common = self.hashes(final, initial + length) + part.astype(np.uint64)
        cut = ((low - initial) * step + final - high).astype(np.uint64)
        every = self.hashes(low, high + length) + cut
        return at, size, least - at, common.view(np.int64), every.view(np.int64)


def blocks(text: str, length: int, size: int) -> Iterator[tuple[int, Block]]:
    """The text's bytes in blocks that share no string of ``length`` bytes but hold them all."""
    data = text.encode("utf-8", "surrogatepass")
    for start in range(0, len(data) - length + 1, size):
        yield start, Block(data[start : start + size + length - 1])


def _tables(found: Iterator[tuple[np.ndarray, ...]], schema: str) -> Iterator[pd.DataFrame]:
    """The columns found for blocks of texts as tables of about ``BLOCK_ROWS`` rows."""
    names, held, rows = [column.split()[0] for column in schema.split(", ")], [], 0
    for columns in found:
        held.append(columns)
        rows += len(columns[-1])
        if rows > BLOCK_ROWS:
            yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*held)))))
            held, rows = [], 0
    if held:
        yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*held)))))


# First string, number of strings, bytes from there to the least substring; hashes of what
# the strings have in common and of all their bytes.
RUNS = "key long, at int, size int, before int, common long, every long"


def stored(df: DataFrame, job: str) -> DataFrame:
    return settled(df, job, compression="zstd")


def judged(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs whose strings are all repeated, and those to compare in shorter runs.

    Of equal runs, one stands for all in the second.
    """
    distinct = runs.groupBy("common", "every").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "at", "size", "before")).alias("run")
    )
    distinct = stored(distinct, "repeat-distinct-runs")
    whole = runs.join(distinct.where("n > 1").select("common", "every"), ["common", "every"])
    unlike = distinct.groupBy("common").agg(F.count("*").alias("runs"), F.min("n").alias("least"))
    unlike = unlike.where("runs > 1 and least = 1").select("common")
    return whole.select("key", "at", "size"), distinct.join(unlike, "common").select("run.*")


def repeated_starts(texts: DataFrame, length: int, block_size: int) -> DataFrame:
    """Where strings start that occur more than once in ``texts`` (key, text), which are distinct.

    One row per text that has any: ``key`` and ``starts``, a list of first start and number
    of starts in a row.
    """

    def all_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def found():
            for batch in batches:
                for key, text in zip(batch["key"], batch["text"]):
                    for start, block in blocks(text, length, block_size):
                        at, *rest = block.runs(length)
                        yield np.full(len(at), key), start + at, *rest

        return _tables(found(), RUNS)

    def shorter(step: int):
        def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            def found():
                for batch in batches:
                    for key, text, own in zip(batch["key"], batch["text"], batch["own"]):
                        own = np.array([(r["at"], r["size"], r["before"]) for r in own], dtype=np.int64)
                        for start, block in blocks(text, length, block_size):
                            at, size, before = own[(start <= own[:, 0]) & (own[:, 0] < start + block_size)].T
                            at, *rest = block.shorter(at - start, size, before, step, length)
                            yield np.full(len(at), key), start + at, *rest

            return _tables(found(), RUNS)

        return runs

    def cut(runs: DataFrame, step: int) -> DataFrame:
        own = runs.groupBy("key").agg(F.collect_list(F.struct("at", "size", "before")).alias("own"))
        return texts.join(own, "key").mapInPandas(shorter(step), RUNS)

    runs = stored(texts.mapInPandas(all_runs, RUNS), "repeat-runs")
    shared = runs.groupBy("common").agg(F.count("*").alias("n")).where("n > 1").select("common")
    repeated, rest = judged(stored(runs.join(shared, "common").select(runs.columns), "repeat-shared-runs"))
    repeated_too, rest = judged(stored(cut(rest, STEP), "repeat-shorter-runs"))
    single = stored(cut(rest, 1).select("key", "at", "every"), "repeat-strings")
    twice = single.groupBy("every").agg(F.count("*").alias("n")).where("n > 1").select("every")
    single = single.join(twice, "every").select("key", "at", F.lit(1).alias("size"))
    repeated = repeated.union(repeated_too).union(single)
    return repeated.groupBy("key").agg(F.collect_list(F.struct("at", "size")).alias("starts"))


def without_repeats(docs: DataFrame, length: int = LENGTH, block_size: int = BLOCK) -> DataFrame:
    """``docs`` plus ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Matches never cross documents; a null text is empty. Equal texts of at
    least ``length`` bytes repeat each other and so lose every byte. Columns of ``docs``
    may have any names but those four.
    """
    if not GRAM + STEP <= length <= BLOCK:
        raise ValueError(f"strings must have {GRAM + STEP} to {BLOCK} bytes")
    texts = few_at_once(docs).where(F.octet_length("text") >= length).groupBy(F.xxhash64("text").alias("key")).agg(
        F.count("*").alias("copies"), F.min("text").alias("text")
    )
    texts = stored(texts, "repeat-texts")
    starts = repeated_starts(texts.select("key", "text"), length, block_size)
    found = texts.select("key", "copies").join(starts, "key", "left").where("copies > 1 or starts is not null")

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for texts, copies, starts in batches:
            out = []
            for text, n, own in zip(texts, copies, starts):
                data = (text or "").encode("utf-8", "surrogatepass")
                edge = np.zeros(len(data) + 1, dtype=np.int32)
                if n > 1:
                    edge[0] = 1
                elif own is not None:
                    at, size = np.array([(r["at"], r["size"]) for r in own]).T
                    np.add.at(edge, at, 1)
                    np.add.at(edge, at + size + length - 1, -1)
                gone = np.cumsum(edge[:-1]) > 0
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                out.append((np.frombuffer(data, np.uint8)[~gone].tobytes(), len(data), int(gone.sum()), spans))
            yield pd.DataFrame(out, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    found = found.select(F.struct("key", "copies", "starts").alias("_found"))
    joined = docs.select(F.struct("*").alias("_doc")).join(
        found, F.xxhash64("_doc.text") == F.col("_found.key"), "left"
    )
    result = cut("_doc.text", F.coalesce("_found.copies", F.lit(0)), "_found.starts")
    return joined.select("_doc", result.alias("_cut")).select("_doc.*", "_cut.*")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats text found elsewhere, and a digest of the rest."""
    out = without_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
