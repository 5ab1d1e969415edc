"""Business event envelopes, one per completed filing, appended once across restarts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.functions.json_body import keys_in_text_order, parse_body
from ledgerfold.sources.tables import Tables
from ledgerfold.streaming.feeds import await_caught_up, fresh_state_dir, read_table_stream

ENVELOPE_SCHEMA = ("filing_id bigint, event_id string, type string, identifier string, effective_date timestamp, "
                   "legal_filings array<string>")


def entity_events(filings: DataFrame, businesses: DataFrame) -> DataFrame:
    """Envelope per completed filing of a known business (stream or table)."""
    keys = keys_in_text_order("filing_json")
    legal = F.when(parse_body("filing_json").isNotNull(),
                   F.filter(keys, lambda k: ~k.isin("header", "business")))
    b = businesses.select(F.col("id").alias("business_id"), "identifier")
    return (filings.where(F.col("status") == "COMPLETED").join(b, "business_id")
            .select(F.col("id").alias("filing_id"),
                    F.sha2(F.concat(F.lit("registry-filing-event:"), F.col("id").cast("string")), 256).alias("event_id"),
                    F.concat(F.lit("registry.business."), F.col("filing_type")).alias("type"), "identifier",
                    "effective_date", F.coalesce(legal, F.array().cast("array<string>")).alias("legal_filings")))


def stream_entity_events_to(spark: SparkSession, data_dir: str, state_dir: str) -> DataFrame:
    """Append envelopes for newly completed filings to ``state_dir/events``; each filing once."""
    sink = os.path.join(state_dir, "events")
    t = Tables(spark, data_dir)
    envelopes = entity_events(read_table_stream(spark, data_dir, "filings"), t.businesses).dropDuplicates(["filing_id"])
    query = (envelopes.writeStream.outputMode("append").format("parquet").option("path", sink)
             .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
             .trigger(availableNow=True).start())
    await_caught_up(query)
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(sink)


def stream_entity_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_entity_events_to(spark, data_dir, fresh_state_dir(spark, "entity-events"))


def run_stream_entity_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_entity_events(spark, data_dir)


STREAM_ENTITY_EVENTS_SQL = """
SELECT f.id AS filing_id, sha256('registry-filing-event:' || CAST(f.id AS VARCHAR)) AS event_id,
  'registry.business.' || f.filing_type AS type, b.identifier, f.effective_date,
  CASE WHEN json_valid(f.filing_json) AND json_type(f.filing_json, '$.filing') = 'OBJECT'
       THEN list_filter(json_keys(f.filing_json, '$.filing'), lambda k: k NOT IN ('header', 'business'))
       ELSE []::VARCHAR[] END AS legal_filings
FROM filings f JOIN businesses b ON b.id = f.business_id WHERE f.status = 'COMPLETED'
"""
