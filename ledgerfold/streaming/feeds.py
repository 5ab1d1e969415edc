"""Stream sources with fixed schemas and helpers to run a query to completion."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerfold.session import ensure_checkpoint_dir, join_path
from ledgerfold.sources.tables import schema_of


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A registry table's Parquet files as a stream (new files are picked up as they land)."""
    return (spark.readStream.schema(schema_of(name)).option("pathGlobFilter", f"{name}.parquet")
            .option("maxFilesPerTrigger", 64).parquet(data_dir))


def fresh_state_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run's checkpoint and sink, under the session's shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    return join_path(base, "streams", f"{job}-{uuid.uuid4().hex}")


def await_caught_up(query: StreamingQuery) -> None:
    """Wait, however long the backlog takes, for an ``availableNow`` query to process everything present and stop."""
    query.awaitTermination()


def overwrite_each_batch(path: str):
    """``foreachBatch`` writer for complete-mode aggregates: each batch replaces the table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write
