"""Shared steps of the vector searches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _finite(vectors: DataFrame) -> DataFrame:
    """The rows with an id and a vector of one finite component or more."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where((F.size("embedding") > 0) & finite)


def usual_length(vectors: DataFrame) -> int:
    """The most frequent number of components, the larger one of equally frequent ones; 0 without vectors."""
    sizes = _finite(vectors).groupBy(F.size("embedding").alias("length")).count()
    return sizes.agg(F.max(F.struct("count", "length"))["length"]).first()[0] or 0


def usable(vectors: DataFrame, length: int) -> DataFrame:
    """(vec_id, vector) with one vector of ``length`` doubles for each id.

    Vectors that are null, of another length, or hold null or non-finite components
    take no part, nor do rows without an id. An id with several vectors keeps the
    smallest, in array order.
    """
    rows = _finite(vectors).where(F.size("embedding") == length).groupBy("vec_id").agg(F.min("embedding").alias("vector"))
    return rows.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>"))


def distinct_enough(vectors: DataFrame, k: int) -> DataFrame:
    """``vectors`` with only the ``k`` + 1 smallest ids of each vector.

    Equal vectors score alike and ties go to smaller ids, so no search for ``k``
    neighbours can return another of them.
    """
    same = Window.partitionBy("vector").orderBy("vec_id")
    return vectors.withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1).drop("place")


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long lists as a two-dimensional array."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best (query_id, vec_id, score) of each query, ranked from 1; ties go to the smaller vec_id."""
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
