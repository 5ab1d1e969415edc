"""Requests to the tax authority: attempts counted per (business, request type, filing)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.session import join_path
from ledgerfold.sources.tables import schema_of
from ledgerfold.streaming.feeds import await_caught_up, fresh_state_dir, read_table_stream
from ledgerfold.streaming.state import BucketedTable

REQUEST = ["business_id", "request_type", "filing_id"]
RETRY_LIMIT = 9


def request_retries(attempts: DataFrame, limit: int = RETRY_LIMIT) -> DataFrame:
    """Per request: retries after the first attempt, done once acknowledged, exhausted at ``limit`` attempts without that.

    Repeated rows of an attempt count once, and attempts after the first
    acknowledgement not at all, in whatever order they arrive.
    """
    once = attempts.groupBy("id", *REQUEST).agg(
        F.min("attempted_at").alias("attempted_at"), F.coalesce(F.max("acknowledged"), F.lit(False)).alias("acknowledged"))
    tried = once.groupBy(*REQUEST).agg(
        F.collect_list("attempted_at").alias("times"), F.min(F.when(F.col("acknowledged"), F.col("attempted_at"))).alias("acknowledged_at"))
    counted = F.filter("times", lambda t: F.col("acknowledged_at").isNull() | (t <= F.col("acknowledged_at")))
    return tried.select(*REQUEST, counted.alias("times"), F.col("acknowledged_at").isNotNull().alias("done")).select(
        *REQUEST, (F.size("times") - 1).cast("bigint").alias("retry_count"), "done", (~F.col("done") & (F.size("times") >= limit)).alias("exhausted"),
        F.array_min("times").alias("first_attempt"), F.array_max("times").alias("last_attempt"))


def stream_request_retries(spark: SparkSession, data_dir: str, state_dir: str | None = None, limit: int = RETRY_LIMIT) -> DataFrame:
    """Follow the authority's responses to the end of the feed and return the state of every request."""
    state_dir = state_dir or fresh_state_dir(spark, "retries")
    attempts = BucketedTable(join_path(state_dir, "attempts"), schema_of("tax_authority_responses"), REQUEST)

    def handle(batch: DataFrame, batch_id: int) -> None:
        attempts.update(batch, batch_id, lambda held: held.unionByName(batch).distinct())

    query = (read_table_stream(spark, data_dir, "tax_authority_responses").writeStream.foreachBatch(handle)
             .option("checkpointLocation", join_path(state_dir, "checkpoint")).trigger(availableNow=True).start())
    await_caught_up(query)
    return request_retries(attempts.rows(spark), limit)


def run_stream_request_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_request_retries(spark, data_dir)
