"""Exact search for the largest inner products by a pivot table.

Vectors are lifted by one coordinate to equal length, so the largest inner
product is the smallest distance. The distances of all vectors to a number of
pivots are computed once. By the triangle inequality, each pivot bounds a
query's distance to a vector from below; the largest bound counts. Vectors that lie
near the same pivot are bounded and evaluated together, for many queries at once.
Each query begins with its most promising group; afterwards a group meets only
those queries whose bound can still beat what they found.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.llm.tables import kept, read
from ledgerfold.llm.vectors import distinct_enough, matrix, nearest, usable, usual_length

PIVOTS = 32
BLOCK_ROWS, BLOCK_QUERIES = 8192, 1024
STEP = 512  # vectors in a group


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """``vectors`` with a last coordinate that brings all to length sqrt(``longest``)."""
    rest = longest - (vectors * vectors).sum(1)
    return np.column_stack([vectors, np.sqrt(np.maximum(rest, 0))])


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (points**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * points @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def best_products(query: np.ndarray, near: np.ndarray, vectors: np.ndarray, table: np.ndarray, ids: np.ndarray, k: int, longest: float) -> tuple[np.ndarray, np.ndarray, int]:
    """(numbers, products) of the ``k`` vectors with the largest product with ``query``, and how many were evaluated.

    ``table`` holds the vectors' distances to the pivots, ``near`` the query's.
    """
    numbers, products, evaluated = all_best_products(query[None], near[None], vectors, table, ids, k, longest)
    found = numbers[0] >= 0
    return numbers[0][found], products[0][found], evaluated


def all_best_products(queries: np.ndarray, near: np.ndarray, vectors: np.ndarray, table: np.ndarray, ids: np.ndarray, k: int, longest: float) -> tuple[np.ndarray, np.ndarray, int]:
    """Like ``best_products``, with a row for each of ``queries``; where there are fewer than ``k`` vectors, numbers end in -1."""
    least = -np.inf if vectors.dtype.kind == "f" else -np.iinfo(vectors.dtype).max
    numbers, products = np.full((len(queries), k), -1), np.full((len(queries), k), least, vectors.dtype)
    closest = table.argmin(1)
    order = np.lexsort((table[np.arange(len(table)), closest], closest))
    groups = np.split(order, range(STEP, len(order), STEP))
    bound = np.zeros((len(queries), len(groups)))
    for group, rows in enumerate(groups):
        nearest_to, farthest_from = table[rows].min(0), table[rows].max(0)
        bound[:, group] = np.maximum(nearest_to - near, near - farthest_from).max(1).clip(0)
    most = (longest + (queries.astype(float) ** 2).sum(1)[:, None] - bound**2) / 2 + 1e-6 * longest + 1  # upper bound on the products
    first, evaluated = most.argmax(1), 0
    for begin in (True, False):
        for group, rows in enumerate(groups):
            asking = np.flatnonzero(first == group if begin else (first != group) & (most[:, group] >= products[:, -1]))
            if not len(asking):
                continue
            scores = queries[asking] @ vectors[rows].T
            evaluated += scores.size
            enough = products[asking, -1:]
            if begin and len(rows) > k:
                enough = np.partition(scores, -k, axis=1)[:, -k, None]
            asked, better = np.nonzero(scores >= enough)
            owner = np.concatenate([np.repeat(np.arange(len(asking)), k), asked])
            number = np.concatenate([numbers[asking].ravel(), rows[better]])
            score = np.concatenate([products[asking].ravel(), scores[asked, better]])
            best = np.lexsort((ids[number], -score, owner))
            best = best[np.searchsorted(owner[best], np.arange(len(asking)))[:, None] + np.arange(k)]
            numbers[asking], products[asking] = number[best], score[best]
    return numbers, products, evaluated


def _numbers(count: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))


def largest_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding, with whole components. A query never
    finds its own id; unusable vectors take no part (see ``usable``). Every query
    meets all vectors, in blocks of bounded size.
    """
    length = usual_length(vectors)
    stored = kept(distinct_enough(usable(vectors, length), k), "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows, longest = stored.agg(F.count("*"), F.coalesce(F.max(square), F.lit(0.0))).first()
    chosen = stored.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).toArrow()
    pivots = lifted(matrix(chosen["vector"]), longest) if len(chosen) else np.zeros((0, 1))
    exact = np.float64 if longest < 2**52 else np.int64  # no sum of products exceeds the longest vector's square

    @F.arrow_udf("array<double>")
    def pivot_distances(vector: pa.Array) -> pa.Array:
        return pa.array(list(distances(lifted(matrix(vector), longest), pivots)) if len(vector) else [], pa.list_(pa.float64()))

    asked = kept(usable(queries, length), "queries")
    blocks, parts = max(1, math.ceil(rows / BLOCK_ROWS)), max(1, math.ceil(asked.count() / BLOCK_QUERIES))
    dealt = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")
    split = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part")
    table = stored.select("vec_id", "vector", pivot_distances("vector").alias("distances"), dealt).select("*", F.explode(_numbers(parts)).alias("part"))
    asked = asked.select("vec_id", "vector", split, F.explode(_numbers(blocks)).alias("block"))

    def search(asked: pa.Table, stored: pa.Table) -> pa.Table:
        columns = [[], [], []]
        if len(asked) and len(stored):
            ids, x, table = stored["vec_id"].to_numpy(), matrix(stored["vector"]), matrix(stored["distances"])
            query_ids, q = asked["vec_id"].to_numpy(), matrix(asked["vector"])
            near = distances(np.column_stack([q, np.zeros(len(q))]), pivots)
            numbers, products, _ = all_best_products(q.astype(exact), near, x.astype(exact), table, ids, k + 1, longest)
            other = (numbers >= 0) & (ids[numbers] != query_ids[:, None])
            other &= other.cumsum(1) <= k
            columns = [np.repeat(query_ids, other.sum(1)), ids[numbers[other]], products[other].astype(np.int64)]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns)})

    found = asked.groupBy("block", "part").cogroup(table.groupBy("block", "part")).applyInArrow(search, "query_id long, vec_id long, score long")
    return nearest(found, k)


def run_largest_embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty largest integer inner products of every twentieth vector, in steps of 1/64."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    vectors = read(spark, folder, "embeddings").select("vec_id", F.when(F.forall("embedding", lambda x: F.abs(x) < float("inf")), whole).alias("embedding"))
    return largest_products(vectors, vectors.where("vec_id % 20 = 0"), 20)
