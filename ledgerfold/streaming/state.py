"""Tables that a stream keeps between its batches, of which a batch rewrites only what it changes.

Rows are dealt to buckets by key. A batch writes each bucket it touches to a folder
of its own number, and the latest folder of a bucket holds. A batch that is tried
again reads what was there before it and writes the same folder, so a stop at any
point changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.session import join_path, path_exists

BUCKETS = 64
ALL = 1 << 30


def written(spark: SparkSession, path: str, schema: str, before: int = ALL) -> DataFrame:
    """Rows that the batches numbered under ``before`` wrote to folders ``batch=..``, with the number in ``batch``."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], f"{schema}, batch int")
    return spark.read.schema(f"{schema}, batch int").option("basePath", path).parquet(path).where(F.col("batch") < before)


def write_batch(table: DataFrame, path: str, batch_id: int, *parts: str) -> None:
    table.write.mode("overwrite").partitionBy(*parts).parquet(join_path(path, f"batch={batch_id}"))


class BucketedTable:
    """A table under ``path`` whose rows belong to the key columns ``keys``."""

    def __init__(self, path: str, schema: str, keys: list[str]) -> None:
        self.rows_path, self.touched_path = join_path(path, "rows"), join_path(path, "touched")
        self.schema = schema
        self.bucket = F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int").alias("bucket")

    def rows(self, spark: SparkSession, before: int = ALL) -> DataFrame:
        """The table as the batches under ``before`` left it, with each row's ``bucket``."""
        latest = written(spark, self.touched_path, "bucket int", before).groupBy("bucket").agg(F.max("batch").alias("batch"))
        stored = written(spark, self.rows_path, f"{self.schema}, bucket int", before)
        return stored.join(F.broadcast(latest), ["bucket", "batch"], "left_semi").drop("batch")  # a row for each bucket

    def update(self, new: DataFrame, batch_id: int, fold: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the buckets of the keys in ``new`` by ``fold`` of their stored rows."""
        spark = new.sparkSession
        touched = new.select(self.bucket).distinct().persist()
        held = self.rows(spark, batch_id).join(F.broadcast(touched), "bucket", "left_semi").drop("bucket")
        write_batch(fold(held).select("*", self.bucket), self.rows_path, batch_id, "bucket")
        write_batch(touched, self.touched_path, batch_id)
        touched.unpersist()
