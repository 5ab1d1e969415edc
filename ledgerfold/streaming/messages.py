"""Email-queue message tracker: each message processed once, deliveries counted."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.functions.json_body import get_str, is_object, parse_body
from ledgerfold.functions.names import is_blank
from ledgerfold.sources.tables import Tables
from ledgerfold.session import path_exists
from ledgerfold.streaming.feeds import await_caught_up, fresh_state_dir, overwrite_each_batch, read_table_stream

MESSAGE_COLUMNS = ("message_id", "subject", "payload", "published_at", "received_at", "delivery_count")
TRACKER_SCHEMA = ("message_id string, message_type string, seen_count int, first_received_at timestamp, "
                  "processable boolean")
LAST_ERROR_LIMIT = 1000


def email_messages(messages: DataFrame) -> DataFrame:
    """Email messages whose payload names a non-blank string type; keyless and malformed ones are dropped."""
    v = parse_body("payload")
    kind = get_str(v, "$.email.type")
    return (messages.where((F.col("subject") == "entity.email") & is_object(v, "$.email") & ~is_blank(kind))
            .withColumn("message_type", kind))


def track_messages(emails: DataFrame) -> DataFrame:
    """Per message: its type, distinct deliveries seen and first arrival (stream or table).

    Identical rows are dropped first (the streaming deduplication keeps one
    key per distinct row), then counted per message id; both steps ignore
    arrival order.
    """
    distinct_rows = emails.dropDuplicates(list(MESSAGE_COLUMNS))
    return distinct_rows.groupBy("message_id").agg(
        F.min("message_type").alias("message_type"), F.count("*").cast("int").alias("seen_count"),
        F.min("received_at").alias("first_received_at"))


def tracker_view(tracked: DataFrame) -> DataFrame:
    return tracked.select("message_id", "message_type", "seen_count", "first_received_at",
                          F.lit(True).alias("processable"))


def tracker_table(tracked: DataFrame, failures: DataFrame | None = None) -> DataFrame:
    """Tracker rows with status, attempts and last error (cut to 1000 characters).

    ``failures`` (message_id, error) lists processing failures; a failed
    message stays processable so a redelivery is retried.
    """
    base = tracked.withColumn("attempts", F.col("seen_count"))
    if failures is None:
        return base.select("*", F.lit("PROCESSED").alias("status"), F.lit(None).cast("string").alias("last_error"),
                           F.lit(True).alias("processable"))
    last = failures.groupBy("message_id").agg(F.max("error").alias("error"))
    return base.join(last, "message_id", "left").select(
        "*", F.when(F.col("error").isNotNull(), "FAILED").otherwise("PROCESSED").alias("status"),
        F.substring("error", 1, LAST_ERROR_LIMIT).alias("last_error"), F.lit(True).alias("processable")
    ).drop("error")


def stream_tracker(spark: SparkSession, data_dir: str, state_dir: str) -> DataFrame:
    """Run the email stream to completion; the tracker table survives restarts under ``state_dir``."""
    table = os.path.join(state_dir, "tracker")
    query = (track_messages(email_messages(read_table_stream(spark, data_dir, "queue_messages")))
             .writeStream.outputMode("complete").foreachBatch(overwrite_each_batch(table))
             .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
             .trigger(availableNow=True).start())
    await_caught_up(query)
    schema = "message_id string, message_type string, seen_count int, first_received_at timestamp"
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table)


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracker_view(stream_tracker(spark, data_dir, fresh_state_dir(spark, "email-tracker")))


def dedup_messages_batch(messages: DataFrame) -> DataFrame:
    """The same rule over a whole table, for checking the stream."""
    return tracker_view(track_messages(email_messages(messages)))


def run_stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_dedup_messages(spark, data_dir)


def run_dedup_messages_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_messages_batch(Tables(spark, data_dir).queue_messages)


STREAM_DEDUP_MESSAGES_SQL = """
WITH m AS (SELECT DISTINCT * FROM queue_messages
           WHERE subject = 'entity.email' AND json_valid(payload) AND json_type(payload, '$.email') = 'OBJECT'
             AND json_type(payload, '$.email.type') = 'VARCHAR' AND trim(json_extract_string(payload, '$.email.type')) <> '')
SELECT message_id, min(json_extract_string(payload, '$.email.type')) AS message_type, CAST(count(*) AS INTEGER) AS seen_count,
  min(received_at) AS first_received_at, true AS processable
FROM m GROUP BY message_id
"""


def run_message_tracker_job(spark: SparkSession, data_dir: str, state_dir: str,
                            failures: DataFrame | None = None) -> DataFrame:
    """Catch up the e-mail stream and write the tracker (status, attempts, last error) under ``state_dir``.

    Rerunning after a stop resumes from the checkpoint; the tracker table is
    rewritten from the stream's complete state, so no message is counted twice.
    """
    tracked = stream_tracker(spark, data_dir, state_dir)
    table = tracker_table(tracked, failures)
    table.write.mode("overwrite").parquet(os.path.join(state_dir, "tracker_status"))
    return spark.read.parquet(os.path.join(state_dir, "tracker_status"))
