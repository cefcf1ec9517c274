"""Approximate nearest neighbours by largest inner product, over a pruned graph.

Vectors are dealt to shards of bounded size. Each shard builds a directed graph:
vectors enter in growing batches, a greedy search from a fixed entry proposes
neighbours, and relaxed pruning keeps an edge only if no kept neighbour is clearly
closer to its end. Queries run a beam search in every shard; the best of all shards
are merged. Equal vectors are indexed once and expanded afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monsoon.llm.common import settled, table

SHARD_ROWS = 8192
QUERY_BLOCK = 8192
DEGREE = 32
BEAM = 96
RELAX = 1.2


def _gaps(points: np.ndarray, at: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Squared distances from each row of ``to`` to its row of point numbers; -1 is far."""
    d = np.einsum("bcd,bcd->bc", diff := points[at] - to[:, None, :], diff)
    d[at < 0] = np.inf
    return d


def beam_search(points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam: int) -> np.ndarray:
    """Numbers of the points found nearest to each query, nearest first, -1 where none."""
    n = len(queries)
    rows = np.arange(n)
    ids = np.full((n, beam), -1, dtype=np.int32)
    ids[:, 0] = 0
    dist = np.full((n, beam), np.inf, dtype=np.float32)
    dist[:, 0] = ((queries - points[0]) ** 2).sum(axis=1)
    done = np.zeros((n, beam), dtype=bool)
    seen = np.zeros((n, len(points) + 1), dtype=bool)  # the last column stands for no point
    seen[:, 0] = True
    while True:
        open_ = np.where(done | (ids < 0), np.inf, dist)
        step = open_.argmin(axis=1)
        live = rows[np.isfinite(open_[rows, step])]
        if not len(live):
            return ids
        done[live, step[live]] = True
        near = graph[ids[live, step[live]]]
        near = np.where(seen[live[:, None], near], -1, near)
        seen[live[:, None], near] |= near >= 0
        both = np.hstack([ids[live], near])
        d = np.hstack([dist[live], _gaps(points, near, queries[live])])
        flags = np.hstack([done[live], np.zeros(near.shape, dtype=bool)])
        best = np.argpartition(d, beam - 1, axis=1)[:, :beam]
        ids[live] = np.take_along_axis(both, best, 1)
        dist[live] = np.take_along_axis(d, best, 1)
        done[live] = np.take_along_axis(flags, best, 1)
        ids[~np.isfinite(dist)] = -1


def prune(points: np.ndarray, own: np.ndarray, near: np.ndarray, degree: int) -> np.ndarray:
    """The diverse neighbours to keep for the points ``own`` among the candidates ``near``."""
    near = np.sort(near, axis=1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
    near[near == own[:, None]] = -1
    d = _gaps(points, near, points[own])
    kept = np.full((len(own), degree), -1, dtype=np.int32)
    rows = np.arange(len(own))
    for k in range(degree):
        pick = d.argmin(axis=1)
        good = np.isfinite(d[rows, pick])
        if not good.any():
            break
        kept[good, k] = near[rows, pick][good]
        between = _gaps(points, near, points[near[rows, pick]])
        d[(RELAX**2 * between <= d) & good[:, None]] = np.inf
        d[rows, pick] = np.inf
    return kept


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = 64) -> np.ndarray:
    """Outgoing edges of every point; the entry is point 0."""
    n = len(points)
    graph = np.full((n, degree), -1, dtype=np.int32)
    at = 1
    while at < n:
        batch = np.arange(at, min(n, 2 * at, at + 512))
        graph[batch] = prune(points, batch, beam_search(points[:at], graph[:at], points[batch], beam), degree)
        source = np.repeat(batch, degree)
        end = graph[batch].ravel()
        source, end = source[end >= 0], end[end >= 0]
        order = np.argsort(end, kind="stable")
        source, end = source[order], end[order]
        place = np.arange(len(end)) - np.searchsorted(end, end)
        for low in range(0, int(place.max(initial=-1)) + 1, degree):
            now = (place >= low) & (place < low + degree)
            own, row = np.unique(end[now], return_inverse=True)
            extra = np.full((len(own), degree), -1, dtype=np.int32)
            extra[row, place[now] - low] = source[now]
            graph[own] = prune(points, own, np.hstack([graph[own], extra]), degree)
        at = batch[-1] + 1
    return graph


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product to each query.

    Both have ``vec_id`` and ``embedding``. A query's own id is no answer to it.
    Vectors that are null, zero, hold a null or non-finite component, or differ in
    length from most take no part; of rows that share a ``vec_id`` one counts.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to
    the smaller ``vec_id``.
    """
    sound = (
        "vec_id is not null and embedding is not null and forall(embedding, x -> x is not null and not isnan(x)"
        " and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)"
    )
    rows = vectors.where(sound).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    rows = settled(rows, "vectors")
    common = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = common.n if common else 0
    rows = rows.where(F.size("embedding") == size)
    # The k + 1 smallest ids of equal vectors are all that an answer can hold.
    order = Window.partitionBy("embedding").orderBy("vec_id")
    few = rows.withColumn("r", F.row_number().over(order)).where(F.col("r") <= k + 1)
    distinct = settled(
        few.groupBy("embedding").agg(F.min("vec_id").alias("least"), F.collect_list("vec_id").alias("ids")), "distinct-vectors"
    )
    square = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    n, longest = distinct.agg(F.count("*"), F.max(square)).first()
    shards = max(1, -(-n // SHARD_ROWS))
    asked = queries.select(F.col("vec_id").alias("query_id")).distinct()
    asked = settled(rows.join(asked, F.col("vec_id") == F.col("query_id")).select("query_id", "embedding"), "queries")
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))

    def index(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("least")
        own = np.stack(part["embedding"].to_numpy()).astype(np.float32)
        # One more component makes all lengths equal, so nearest means largest product.
        rest = np.sqrt(np.maximum(0, longest - (own.astype(float) ** 2).sum(axis=1)))
        graph = build_graph(np.hstack([own, rest[:, None]]).astype(np.float32))
        return pd.DataFrame(
            {"shard": [part["shard"].iloc[0]], "least": [part["least"].to_numpy("<i8").tobytes()],
             "own": [own.tobytes()], "rest": [rest.tobytes()], "graph": [graph.tobytes()]}
        )

    def search(held: pd.DataFrame, asks: pd.DataFrame) -> pd.DataFrame:
        names = ["query_id", "least", "score"]
        if held.empty or asks.empty:
            return pd.DataFrame(columns=names)
        h = held.iloc[0]
        own = np.frombuffer(h["own"], np.float32).reshape(-1, size)
        points = np.hstack([own, np.frombuffer(h["rest"])[:, None]]).astype(np.float32)
        graph = np.frombuffer(h["graph"], np.int32).reshape(len(own), -1)
        least, out = np.frombuffer(h["least"], "<i8"), []
        for at in range(0, len(asks), 512):
            q = np.stack(asks["embedding"].iloc[at : at + 512].to_numpy()).astype(np.float64)
            found = beam_search(points, graph, np.hstack([q, np.zeros((len(q), 1))]).astype(np.float32), BEAM)
            score = np.einsum("bcd,bd->bc", own[found].astype(np.float64), q)
            score[found < 0] = -np.inf
            best = np.argsort(-score, axis=1, kind="stable")[:, : k + 1]
            ids = np.repeat(asks["query_id"].iloc[at : at + 512].to_numpy(), best.shape[1])
            s = np.take_along_axis(score, best, 1).ravel()
            rows = pd.DataFrame({"query_id": ids, "least": least[np.take_along_axis(found, best, 1).ravel()], "score": s})
            out.append(rows[np.isfinite(s)])
        return pd.concat(out)

    dealt = distinct.select("least", "embedding", F.pmod(F.xxhash64("least"), F.lit(shards)).cast("int").alias("shard"))
    graphs = dealt.groupBy("shard").applyInPandas(index, "shard int, least binary, own binary, rest binary, graph binary")
    graphs = settled(graphs, "graphs").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    spread = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    )
    found = graphs.groupBy("shard", "block").cogroup(spread.groupBy("shard", "block")).applyInPandas(
        search, "query_id long, least long, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "least")
    top = found.withColumn("r", F.row_number().over(best)).where(F.col("r") <= k + 1).drop("r")
    every = top.join(distinct.select("least", "ids"), "least").select("query_id", "score", F.explode("ids").alias("vec_id"))
    final = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        every.where("vec_id != query_id").withColumn("rank", F.row_number().over(final))
        .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, among all others."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
