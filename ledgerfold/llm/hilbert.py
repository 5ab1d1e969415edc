"""Approximate nearest neighbours by shifted Hilbert curves.

Each curve projects the vectors to a few random directions, shifts them and
orders them along a Hilbert curve, on which close points mostly stay close.
Spark cuts every order into key ranges of equal size. A query is compared with
the ranges around its own key; the finds of all curves are merged and ranked by
their exact cosines.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.llm.tables import kept, read
from ledgerfold.llm.vectors import distinct_enough, matrix, nearest, usable, usual_length

CURVES, DIRECTIONS, BITS = 8, 4, 10
#: Share of each order that a query meets. On vectors without any structure, 0.2
#: finds 97 % of the five nearest; clustered ones need much less.
WINDOW = 0.2
RANGE_ROWS, LEAST_RANGES = 4096, 20


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of points with whole coordinates under 2**bits (one row each)."""
    axes = [c.copy() for c in points.T.astype(np.int64)]
    for level in range(bits - 1, 0, -1):  # undo the turns and flips of each level, from the coarsest
        low = (1 << level) - 1
        for i, axis in enumerate(axes):
            flip = (axis >> level & 1).astype(bool)
            swap = np.where(flip, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(flip, low, swap)
            if i:
                axis ^= swap
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    turned = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    key = np.zeros_like(turned)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | ((axis ^ turned) >> level & 1)
    return key


def curve_keys(vectors: np.ndarray) -> np.ndarray:
    """Key of each vector on each of the curves (rows x curves); only directions count, not lengths."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    keys = []
    for curve in range(CURVES):
        random = np.random.default_rng(curve)
        directions = np.linalg.qr(random.normal(size=(unit.shape[1], min(DIRECTIONS, unit.shape[1]))))[0]
        spread = unit @ directions * math.sqrt(unit.shape[1]) / 6 + 0.5 + random.uniform(-0.1, 0.1, directions.shape[1])
        keys.append(hilbert_keys(np.clip(spread * (1 << BITS), 0, (1 << BITS) - 1), BITS))
    return np.column_stack(keys)


def neighbours(vectors: DataFrame, queries: DataFrame, k: int, window: float = WINDOW) -> DataFrame:
    """About the ``k`` vectors with the largest cosine to each query: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding; a query never finds its own id. Zero and
    unusable vectors take no part (see ``usable``). Fewer rows come back where there
    are fewer vectors. The cost grows with ``window`` times both tables.
    """

    @F.arrow_udf("array<bigint>")
    def keys(vector: pa.Array) -> pa.Array:
        return pa.array(list(curve_keys(matrix(vector))), pa.list_(pa.int64())) if len(vector) else pa.array([], pa.list_(pa.int64()))

    def keyed(table: DataFrame) -> DataFrame:
        table = table.where(F.exists("vector", lambda x: x != 0))
        low = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20))  # spreads equal keys over ranges
        return table.select("vec_id", "vector", F.posexplode(keys("vector")).alias("curve", "key")).withColumn("key", F.shiftleft("key", 20) + low)

    length = usual_length(vectors)
    places = kept(keyed(distinct_enough(usable(vectors, length), k)), "curve-places")
    rows = places.where("curve = 0").count()
    ranges = max(LEAST_RANGES, math.ceil(rows / RANGE_ROWS))
    reach = math.ceil(window * ranges / 2)
    cuts = F.percentile_approx("key", F.array(*(F.lit(i / ranges) for i in range(1, ranges))), F.lit(100 * ranges))
    cuts = places.groupBy("curve").agg(cuts.alias("cuts"))
    own = F.size(F.filter("cuts", lambda c: c < F.col("key")))
    stored = places.join(F.broadcast(cuts), "curve").select("curve", own.alias("range"), "vec_id", "vector")  # one row per curve
    asked = keyed(usable(queries, length)).join(F.broadcast(cuts), "curve").withColumn("own", own)
    asked = asked.select("curve", F.explode(F.sequence(F.greatest(F.col("own") - reach, F.lit(0)), F.least(F.col("own") + reach, F.lit(ranges - 1)))).alias("range"), "vec_id", "vector")

    def search(asked: pa.Table, stored: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(asked) and len(stored):
            ids, x = stored["vec_id"].to_numpy(), matrix(stored["vector"])
            lengths = np.linalg.norm(x, axis=1)
            for query_id, q in zip(asked["vec_id"].to_numpy(), matrix(asked["vector"])):
                rough = x @ q / lengths
                rough[ids == query_id] = -np.inf
                least = np.partition(rough, -k)[-k] if len(rough) > k else -np.inf
                near = np.flatnonzero((rough >= least - 1e-9 * np.linalg.norm(q)) & (rough > -np.inf))
                score = (x[near] * q).sum(1) / (lengths[near] * np.linalg.norm(q))  # the same for equal vectors
                best = np.lexsort((ids[near], -score))[:k]
                out.append((np.full(len(best), query_id), ids[near][best], score[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [[], [], []]
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("query_id", "vec_id", "score"), columns, (pa.int64(), pa.int64(), pa.float64()))})

    found = asked.groupBy("curve", "range").cogroup(stored.groupBy("curve", "range")).applyInArrow(search, "query_id long, vec_id long, score double")
    return nearest(found, k)


def run_embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors, by cosine, of every fiftieth one."""
    vectors = read(spark, folder, "embeddings").select("vec_id", "embedding")
    return neighbours(vectors, vectors.where("vec_id % 50 = 0"), 5)
