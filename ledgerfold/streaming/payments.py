"""Payment messages: match tokens to filings, mark them paid, release them at their effective time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold import DEFAULT_AS_OF
from ledgerfold.functions.json_body import get_text, parse_body
from ledgerfold.session import join_path
from ledgerfold.sources.tables import Tables
from ledgerfold.streaming.feeds import await_caught_up, fresh_state_dir, read_table_stream
from ledgerfold.streaming.releases import release_in_time
from ledgerfold.streaming.state import BucketedTable

PUBLISHED_SCHEMA = "payload struct<filing: struct<id: bigint>>"  # stated, as a run may have published nothing
PROGRESS_SCHEMA = "payment_id string, completed boolean, paid_at timestamp"


def payment_messages(messages: DataFrame) -> DataFrame:
    """Payment messages with a non-blank token id (works on a stream or a table)."""
    v = parse_body("payload")
    token = get_text(v, "$.paymentToken.id")
    return (messages.where(F.col("subject") == "entity.filing.payment")
            .select("message_id", token.alias("payment_id"), get_text(v, "$.paymentToken.statusCode").alias("status"),
                    "published_at")
            .where(F.col("payment_id").isNotNull() & (F.trim(F.col("payment_id")) != "")))


def token_progress(payments: DataFrame) -> DataFrame:
    """Per token: was any message COMPLETED, and the earliest such publication time.

    Both are commutative, idempotent aggregates, so message order,
    redeliveries and lateness cannot change them.
    """
    done = F.col("status") == "COMPLETED"
    return payments.groupBy("payment_id").agg(
        F.coalesce(F.max(done), F.lit(False)).alias("completed"),
        F.min(F.when(done, F.col("published_at"))).alias("paid_at"))


def matched_filings(filings: DataFrame) -> DataFrame:
    """The filing that each payment token belongs to (the first of several), in ``f``."""
    return (filings.where(F.col("payment_id").isNotNull()).groupBy("payment_id")
            .agg(F.min_by(F.struct(F.col("id").alias("filing_id"), "status", "effective_date"), "id").alias("f")))


def settle_payments(progress: DataFrame, filings: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Outcome and release decision per token given the token progress table."""
    outcome = (F.when(F.col("f").isNull(), "UNMATCHED")
               .when(F.col("f.status") == "COMPLETED", "IGNORED_COMPLETED")
               .when(~F.col("completed"), "IGNORED_FAILED")
               .otherwise("PAID"))
    release = F.coalesce((outcome == "PAID") & (F.col("f.effective_date") <= F.lit(as_of).cast("timestamp")),
                         F.lit(False))
    return progress.join(matched_filings(filings), "payment_id", "left").select(
        "payment_id", F.col("f.filing_id").alias("filing_id"), outcome.alias("outcome"), release.alias("release"),
        "paid_at", F.col("f.effective_date").alias("effective_date"))


def stream_token_progress(spark: SparkSession, data_dir: str, state_dir: str) -> DataFrame:
    """Run the payment stream to completion and return the token progress table, of which a batch rewrites what it changes."""
    tokens = BucketedTable(join_path(state_dir, "tokens"), PROGRESS_SCHEMA, ["payment_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = token_progress(batch)
        tokens.update(new, batch_id, lambda held: held.unionByName(new).groupBy("payment_id").agg(
            F.max("completed").alias("completed"), F.min("paid_at").alias("paid_at")))

    await_caught_up(payment_messages(read_table_stream(spark, data_dir, "queue_messages")).writeStream.foreachBatch(handle)
                    .option("checkpointLocation", join_path(state_dir, "checkpoint")).trigger(availableNow=True).start())
    return tokens.rows(spark).drop("bucket")


def release_paid_filings(spark: SparkSession, data_dir: str, state_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Paid filings with the later of payment and effective date, held in the stream's state until then.

    A filing that is already completed takes no payment. Each released one is published to the filer once.
    """
    completed = payment_messages(read_table_stream(spark, data_dir, "queue_messages")).where("status = 'COMPLETED'")
    open_filings = matched_filings(Tables(spark, data_dir).filings).select("payment_id", "f.*").where("not status <=> 'COMPLETED'")
    return release_in_time(completed.select("payment_id", F.col("published_at").alias("paid_at")),
                           open_filings.select("payment_id", "filing_id", "effective_date"), state_dir, datetime.fromisoformat(as_of))


def run_payment_stream_job(spark: SparkSession, data_dir: str, state_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The payment worker as a restartable job.

    State lives under ``state_dir``. After catching up it writes the paid-status updates for matched
    filings and a report of unknown tokens; filings whose time has come are published to the filer once each.
    """
    t = Tables(spark, data_dir)
    settled = settle_payments(stream_token_progress(spark, data_dir, state_dir), t.filings, as_of).cache()
    (settled.where(F.col("outcome") == "PAID").select("filing_id", F.lit("PAID").alias("status"),
                                                      F.col("paid_at").alias("payment_completion_date"))
     .write.mode("overwrite").parquet(join_path(state_dir, "filing_updates")))
    settled.where(F.col("outcome") == "UNMATCHED").select("payment_id").write.mode("overwrite").parquet(
        join_path(state_dir, "unmatched_tokens"))
    release_paid_filings(spark, data_dir, state_dir, as_of)
    return settled


def stream_payments(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    progress = stream_token_progress(spark, data_dir, fresh_state_dir(spark, "payments"))
    return settle_payments(progress, t.filings, as_of).select("payment_id", "filing_id", "outcome", "release")


def stream_effective_release(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    released = release_paid_filings(spark, data_dir, fresh_state_dir(spark, "release"), as_of)
    return released.where("filing_id is not null").select("filing_id", "paid_at", "release_at", "released")


def run_stream_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_payments(spark, data_dir)


def run_stream_effective_release(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_effective_release(spark, data_dir)


_PAYMENTS_SQL = """
WITH m AS (SELECT * FROM queue_messages WHERE subject = 'entity.filing.payment' AND json_valid(payload)
           AND json_type(payload, '$.paymentToken.id') NOT IN ('OBJECT', 'ARRAY', 'NULL')
           AND trim(json_extract_string(payload, '$.paymentToken.id')) <> ''),
t AS (SELECT json_extract_string(payload, '$.paymentToken.id') AS payment_id,
        coalesce(bool_or(json_type(payload, '$.paymentToken.statusCode') NOT IN ('OBJECT', 'ARRAY', 'NULL')
                         AND json_extract_string(payload, '$.paymentToken.statusCode') = 'COMPLETED'), false) AS completed,
        min(CASE WHEN json_type(payload, '$.paymentToken.statusCode') NOT IN ('OBJECT', 'ARRAY', 'NULL')
                 AND json_extract_string(payload, '$.paymentToken.statusCode') = 'COMPLETED' THEN published_at END) AS paid_at
      FROM m GROUP BY 1),
f AS (SELECT payment_id, arg_min_null(id, id) AS filing_id, arg_min_null(status, id) AS status, arg_min_null(effective_date, id) AS eff
      FROM filings WHERE payment_id IS NOT NULL GROUP BY payment_id),
s AS (SELECT t.payment_id, f.filing_id, t.paid_at, f.eff,
        CASE WHEN f.filing_id IS NULL THEN 'UNMATCHED' WHEN f.status = 'COMPLETED' THEN 'IGNORED_COMPLETED'
             WHEN NOT t.completed THEN 'IGNORED_FAILED' ELSE 'PAID' END AS outcome
      FROM t LEFT JOIN f ON f.payment_id = t.payment_id)
"""

STREAM_PAYMENTS_SQL = _PAYMENTS_SQL + """
SELECT payment_id, filing_id, outcome,
  coalesce(outcome = 'PAID' AND eff <= TIMESTAMPTZ '2026-07-01 00:00:00+00', false) AS release FROM s
"""

STREAM_EFFECTIVE_RELEASE_SQL = _PAYMENTS_SQL + """
SELECT filing_id, min(paid_at) AS paid_at, greatest(min(paid_at), max(eff)) AS release_at,
  coalesce(greatest(min(paid_at), max(eff)) <= TIMESTAMPTZ '2026-07-01 00:00:00+00', false) AS released
FROM s WHERE outcome = 'PAID' GROUP BY filing_id
"""
