"""The filer as a stream: apply filing messages incrementally and idempotently.

The registry is kept as the elements in force (``plans.structures``), dealt to
buckets of businesses. Each micro-batch sets malformed messages aside, reads the
filings it names that were never applied before, folds their changes into the
stored elements, and writes the buckets they touch. Every output lies in a folder
of its batch, so a retried batch rewrites its own folders only and a restart
resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.functions.json_body import get_int, parse_body
from ledgerfold.operators.keyed_lists import SET, in_force
from ledgerfold.plans.structures import element_changes
from ledgerfold.session import join_path
from ledgerfold.sources.tables import Tables
from ledgerfold.streaming.feeds import await_caught_up, fresh_state_dir, read_table_stream
from ledgerfold.streaming.state import BucketedTable, write_batch, written

OUTCOME_SCHEMA = "message_id string, filing_id bigint, outcome string"
OWNER = ["business_id", "kind", "role"]
ELEMENTS = ("business_id bigint, filing_id bigint, effective_date timestamp, kind string, role string, element string, value string, detail string, "
            "until struct<at: timestamp, cause: bigint>")


def stored_elements(state_dir: str) -> BucketedTable:
    """The elements in force of every business to which the stream has applied a filing."""
    return BucketedTable(join_path(state_dir, "elements"), ELEMENTS, ["business_id"])


def classify_filer_messages(messages: DataFrame, filings: DataFrame) -> DataFrame:
    """Outcome per filer message: BAD_MESSAGE, NOT_FOUND, NOT_PAID, or APPLIED (stream or table)."""
    m = messages.where(F.col("subject") == "entity.filer").select(
        "message_id", get_int(parse_body("payload"), "$.filing.id").alias("filing_id"))
    known = filings.select(F.col("id").alias("filing_id"), F.coalesce("status", F.lit("")).alias("status"))
    return m.join(known, "filing_id", "left").select(
        "message_id", "filing_id",
        F.when(F.col("filing_id").isNull(), "BAD_MESSAGE").when(F.col("status").isNull(), "NOT_FOUND")
        .when(F.col("status").isin("PAID", "COMPLETED"), "APPLIED").otherwise("NOT_PAID").alias("outcome"))


def apply_filings(stored: DataFrame, filings: DataFrame) -> DataFrame:
    """Every element that ``stored`` held or ``filings`` set, with ``until`` for those that a filing ended.

    The filings count after everything stored, in ledger order among themselves.
    """
    began = F.lit("0001-01-01").cast("timestamp")
    held = stored.select(*OWNER, "element", "value", "detail", "filing_id", "effective_date", F.lit(SET).alias("op"), F.lit(None).cast("timestamp").alias("at"))
    new = element_changes(filings).withColumn("at", F.coalesce("effective_date", began))
    found = in_force(held.unionByName(new), OWNER, "at", "filing_id")
    return found.select("business_id", "filing_id", "effective_date", "kind", "role", "element", "value", "detail", "until")


def _apply_batch(filings: DataFrame, state_dir: str):
    outcomes, elements = join_path(state_dir, "outcomes"), stored_elements(state_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("message_id", "filing_id", "outcome").persist()
        applied = F.col("outcome") == "APPLIED"
        earlier = written(batch.sparkSession, outcomes, OUTCOME_SCHEMA, batch_id).where(applied)
        named = out.where(applied).select(F.col("filing_id").alias("id")).distinct()
        new = filings.join(named, "id", "left_semi").join(earlier.select(F.col("filing_id").alias("id")), "id", "left_anti").persist()

        def fold(held: DataFrame) -> DataFrame:
            after = apply_filings(held, new).persist()
            write_batch(after.where("until is not null"), join_path(state_dir, "ended"), batch_id)
            return after.where("until is null")

        elements.update(new.where("business_id is not null"), batch_id, fold)
        write_batch(out.where(~applied), join_path(state_dir, "dead_letters"), batch_id)
        write_batch(out, outcomes, batch_id)  # last: from here on, these filings count as applied
        new.unpersist()
        out.unpersist()
    return handle


def stream_filer(spark: SparkSession, data_dir: str, state_dir: str) -> DataFrame:
    """Run the filer stream to completion; returns every message outcome recorded so far."""
    filings = Tables(spark, data_dir).filings
    query = (classify_filer_messages(read_table_stream(spark, data_dir, "queue_messages"), filings)
             .writeStream.foreachBatch(_apply_batch(filings, state_dir))
             .option("checkpointLocation", join_path(state_dir, "checkpoint"))
             .trigger(availableNow=True).start())
    await_caught_up(query)
    return written(spark, join_path(state_dir, "outcomes"), OUTCOME_SCHEMA)


def filer_results(outcomes: DataFrame) -> DataFrame:
    """One row per filing named by well-formed messages: deliveries and outcome; redeliveries are harmless."""
    return (outcomes.where(F.col("filing_id").isNotNull()).dropDuplicates(["message_id", "filing_id"])
            .groupBy("filing_id").agg(F.count("*").alias("messages"), F.max("outcome").alias("outcome")))


def stream_apply_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filer_results(stream_filer(spark, data_dir, fresh_state_dir(spark, "filer")))


def run_stream_apply_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_apply_filings(spark, data_dir)
