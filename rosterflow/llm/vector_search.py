"""Exact search for the highest inner products with a ball tree in each shard of the vectors.

Vectors are dealt into shards of bounded size, queries into blocks of bounded size, and every
block visits every shard.  A shard's vectors stand in a tree of balls; for a query q, no vector
within a ball of centre c and radius r has an inner product above q.c + |q| r.  The search enters
the children of a ball in the order of that bound and leaves out each ball whose bound is below the
query's current k-th score.  That score is shared: it starts as the k-th best within the query's own
block, which holds candidates as well, and carries over from ball to ball.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from rosterflow.llm.common import read_table

SHARD_ROWS = 32_768
BLOCK_ROWS = 4_096
LEAF_ROWS = 512
_LOWEST = -np.iinfo(np.int64).max  # can be negated
_FOUND = "query_id long, vec_id long, score long"


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers; in floating point where that is exact, as it is faster."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0))
    if largest * queries.shape[1] < 2**53:
        return (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64)
    return queries @ vectors.T


class Ball:
    """A ball around some of a shard's rows, cut in two where they spread most, down to leaves."""

    def __init__(self, vectors: np.ndarray, rows: np.ndarray):
        own = vectors[rows].astype(np.float64)
        self.rows, self.centre = rows, own.mean(0)
        self.radius = float(np.sqrt(((own - self.centre) ** 2).sum(1).max()))
        self.halves: list[Ball] = []
        if len(rows) > LEAF_ROWS:
            far = own[np.argmax(((own - self.centre) ** 2).sum(1))]
            order = np.argsort((own - self.centre) @ (far - self.centre), kind="stable")
            middle = len(rows) // 2
            self.halves = [Ball(vectors, rows[order[:middle]]), Ball(vectors, rows[order[middle:]])]

    def bound(self, queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
        top = queries @ self.centre + norms * self.radius
        return top + 1e-9 * (np.abs(top) + norms * (self.radius + np.linalg.norm(self.centre)))


class Best:
    """The k best candidates of each query so far; equal scores go to the smaller id."""

    def __init__(self, floor: np.ndarray, k: int):
        self.floor = floor  # no result can score less
        self.scores = np.full((len(floor), k), _LOWEST)
        self.ids = np.full((len(floor), k), np.iinfo(np.int64).max)

    def add(self, at: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        k = self.scores.shape[1]
        if scores.shape[1] > k:  # all that reach the k-th score of this leaf, ties included
            kth = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k]
            kept = (scores >= np.maximum(kth, self.floor[at])[:, None])
            width = max(int(kept.sum(1).max()), 1)
            order = np.argsort(~kept, axis=1, kind="stable")[:, :width]
            ids = ids[order]
            scores = np.where(np.take_along_axis(kept, order, 1),
                              np.take_along_axis(scores, order, 1), _LOWEST)
        else:
            ids = np.broadcast_to(ids, scores.shape)
        scores = np.concatenate([self.scores[at], scores], 1)
        ids = np.concatenate([self.ids[at], ids], 1)
        order = np.lexsort((ids, -scores), axis=1)[:, :k]
        self.scores[at] = np.take_along_axis(scores, order, 1)
        self.ids[at] = np.take_along_axis(ids, order, 1)
        self.floor[at] = np.maximum(self.floor[at], self.scores[at, -1])


def _visit(ball: Ball, at: np.ndarray, queries: np.ndarray, norms: np.ndarray, query_ids: np.ndarray,
           vectors: np.ndarray, ids: np.ndarray, best: Best) -> None:
    at = at[ball.bound(queries[at], norms[at]) >= best.floor[at]]
    if not len(at):
        return
    if not ball.halves:
        scores = _products(queries[at], vectors[ball.rows])
        scores[ids[ball.rows] == query_ids[at][:, None]] = _LOWEST
        best.add(at, scores, ids[ball.rows])
        return
    first, second = (half.bound(queries[at], norms[at]) for half in ball.halves)
    leads = first >= second
    for half, own in ((0, leads), (1, np.ones_like(leads)), (0, ~leads)):
        _visit(ball.halves[half], at[own], queries, norms, query_ids, vectors, ids, best)


def _search(k: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(vectors) or not len(queries):
            return pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "vec_id", "score")})
        rows, ids = _matrix(vectors["vector"]), vectors["vec_id"].to_numpy()
        asked, query_ids = _matrix(queries["vector"]), queries["vec_id"].to_numpy()
        best = Best(queries["floor"].to_numpy().copy(), k)
        _visit(Ball(rows, np.arange(len(rows))), np.arange(len(asked)), asked,
               np.sqrt((asked.astype(np.float64) ** 2).sum(1)), query_ids, rows, ids, best)
        found = best.scores > _LOWEST
        return pa.table({"query_id": np.repeat(query_ids, found.sum(1)), "vec_id": best.ids[found],
                         "score": best.scores[found]})
    return run


def _floors(k: int):
    """Each query's k-th best score within its own block, a lower bound on its final one."""
    def run(block: pa.Table) -> pa.Table:
        rows, ids = _matrix(block["vector"]), block["vec_id"].to_numpy()
        floor = np.full(len(rows), _LOWEST)
        for start in range(0, len(rows), 1024):
            scores = _products(rows[start:start + 1024], rows)
            scores[ids[start:start + 1024, None] == ids] = _LOWEST
            if len(rows) > k:
                floor[start:start + 1024] = np.partition(scores, len(rows) - k, axis=1)[:, -k]
        return block.append_column("floor", pa.array(floor))
    return run


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5,
                       shard_rows: int = SHARD_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` rows of the highest inner product for every query among all other rows.

    ``vectors`` holds ``vec_id`` and ``vector``, an array of whole numbers; the caller leaves out rows
    with nulls.  Inner products must fit 64 bits.  A query's own rows are those with its id.  Query rows
    that repeat as a whole are asked once; candidates that repeat count each time.  Vectors are
    compared with those of the same length.  Returns query_id, rank from 1, vec_id and score.
    """
    own = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                         F.col("vector").cast("array<bigint>").alias("vector"),
                         F.size("vector").alias("size")).where("size > 0")
    asked = own.where(is_query).distinct()
    shards = own.count() // shard_rows + 1
    blocks = asked.count() // block_rows + 1
    dealt = own.withColumn("shard", F.pmod(F.xxhash64(F.lit(1), "vec_id", "vector"),
                                           F.lit(shards)).cast("int"))
    blocked = asked.withColumn("block", F.pmod(F.xxhash64(F.lit(2), "vec_id"), F.lit(blocks)).cast("int"))
    floors = blocked.groupBy("size", "block").applyInArrow(
        _floors(k), "vec_id long, vector array<bigint>, size int, block int, floor long")
    every_shard = floors.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<int>")))
    every_block = dealt.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<int>")))
    keys = ["size", "shard", "block"]
    found = every_block.groupBy(*keys).cogroup(every_shard.groupBy(*keys)).applyInArrow(_search(k), _FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth embedding, the five others of the highest inner product.

    Components count in steps of 1/256.  Vectors that are null or hold a null, infinite or undefined
    component take no part.
    """
    rows = read_table(spark, folder, "embeddings")
    wide = F.col("embedding").cast("array<double>")
    sound = F.coalesce(F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x)
                                & (F.abs(x) < F.lit(float("inf")))), F.lit(False))
    whole = (rows.where("vec_id is not null").where(sound)
             .select("vec_id", F.transform(wide, lambda x: F.floor(x * 256)).alias("vector")))
    return top_inner_products(whole, F.col("vec_id") % 50 == 0)
