"""Scheduled jobs with side effects: each computes its query and writes or publishes the result.

Outputs go under folders passed in by the caller; every write replaces its own
dated or keyed folder (or appends rows that carry their own key), so a job
that is stopped and rerun does not publish anything twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold import DEFAULT_AS_OF
from ledgerfold.functions.rules import fee_code_table
from ledgerfold.operators.versions import current
from ledgerfold.plans import deadlines, filings, legacy, migration, quality, reports, snapshots, temporal
from ledgerfold.session import path_exists
from ledgerfold.sources.sinks import publish_once, write_snapshot, write_titled_csv
from ledgerfold.sources.tables import Tables

CURSOR_SCHEMA = "cursor bigint"
LINKS_SCHEMA = "filing_id bigint, event_id bigint"


def run_ar_reminder_job(spark: SparkSession, data_dir: str, out_dir: str, run_date: str) -> DataFrame:
    """Daily: one e-mail message per business whose report anniversary is ``run_date``, with year and fee."""
    t = Tables(spark, data_dir)
    due = deadlines.ar_reminders(t.businesses, date_from=run_date, date_to=run_date)
    fees = F.broadcast(fee_code_table(spark).where(F.col("filing") == "annualReport").select(
        F.col("legal_type"), F.col("fee_code").alias("ar_fee")))
    msgs = (due.join(t.businesses.select(F.col("id").alias("business_id"), "legal_type"), "business_id")
            .join(fees, "legal_type", "left")
            .select(F.lit("annualReport").alias("type"), F.lit("reminder").alias("option"),
                    F.col("business_id").alias("businessId"), F.col("ar_year").alias("arYear"),
                    F.col("ar_fee").alias("arFee")))
    publish_once(msgs, "entity.email", os.path.join(out_dir, f"ar_reminders_{run_date}"))
    return due


def run_overdue_ar_job(spark: SparkSession, data_dir: str, out_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One outstanding-report reminder per overdue benefit company."""
    overdue = deadlines.overdue_ar(Tables(spark, data_dir).businesses, as_of)
    msgs = overdue.select(F.lit("annualReport").alias("type"), F.lit("outstanding").alias("option"),
                          F.col("business_id").alias("businessId"), F.col("ar_year").alias("arYear"))
    publish_once(msgs, "entity.email", os.path.join(out_dir, f"overdue_ar_{as_of[:10]}"))
    return overdue


def run_due_filings_job(spark: SparkSession, data_dir: str, out_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Hourly: hand every paid filing whose effective time has arrived to the filer."""
    due = deadlines.due_filings(Tables(spark, data_dir).filings, as_of)
    stamp = as_of.replace(" ", "T").replace(":", "")
    publish_once(due.select(F.struct(F.col("filing_id").alias("id")).alias("filing")), "entity.filer",
                     os.path.join(out_dir, f"due_filings_{stamp}"))
    return due


def run_explode_legal_filings_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the section rows and, beside them, the ids of filings whose body does not parse."""
    f = Tables(spark, data_dir).filings
    sections = filings.explode_legal_filings(f)
    write_snapshot(sections, os.path.join(out_dir, "legal_filings"))
    write_snapshot(filings.unparsable_bodies(f), os.path.join(out_dir, "unparsable_bodies"))
    return sections


def run_build_version_history_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the rebuilt version table and the current table derived from it."""
    t = Tables(spark, data_dir)
    log = t.business_versions.drop("end_transaction_id")
    history = temporal.build_version_history(log)
    versions = log.dropDuplicates(["id", "transaction_id"]).join(
        history.select("id", "transaction_id", "end_transaction_id"), ["id", "transaction_id"])
    write_snapshot(versions, os.path.join(out_dir, "business_versions"))
    write_snapshot(current(versions).drop("transaction_id", "end_transaction_id", "operation_type"),
                   os.path.join(out_dir, "businesses"))
    return history


def run_import_snapshot_job(spark: SparkSession, data_dir: str, incoming_dir: str, out_dir: str) -> DataFrame:
    """Merge an incoming businesses CSV export (fixed schema) into the table and write a new snapshot."""
    t = Tables(spark, data_dir)
    incoming = snapshots.read_incoming_csv(spark, incoming_dir, "businesses")
    merged = snapshots.import_snapshot(t.businesses, incoming)
    write_snapshot(merged, os.path.join(out_dir, "businesses"))
    return merged


def run_daily_filing_report_job(spark: SparkSession, data_dir: str, out_dir: str, run_date: str) -> str:
    """Daily: the report of the local day before ``run_date`` in a dated folder."""
    t = Tables(spark, data_dir)
    day = spark.sql(f"SELECT CAST(date_sub(DATE '{run_date}', 1) AS STRING)").first()[0]
    report = reports.daily_filing_report(t.filings, t.businesses, t.users, day, day)
    return reports.write_daily_filing_report(report, os.path.join(out_dir, f"daily_filing_report_{day}"))


def run_monthly_coop_filings_job(spark: SparkSession, data_dir: str, out_dir: str, as_of: str = DEFAULT_AS_OF) -> str:
    """Monthly: cooperative filings of the last month in a CSV named for that month."""
    t = Tables(spark, data_dir)
    rows = reports.monthly_coop_filings(t.filings, t.businesses, as_of, months=1)
    month = spark.sql(f"SELECT date_format(add_months(TIMESTAMP '{as_of}', -1), 'yyyy-MM')").first()[0]
    return write_titled_csv([("cooperative_filings", rows, ["cooperative_number"])],
                            os.path.join(out_dir, f"coop_filings_{month}"))


def run_coop_monthly_statistics_job(spark: SparkSession, data_dir: str, out_dir: str,
                                    as_of: str = DEFAULT_AS_OF) -> str:
    t = Tables(spark, data_dir)
    stats = reports.coop_monthly_statistics(t.businesses, t.party_role_versions, t.parties, t.address_versions, as_of)
    month = spark.sql(f"SELECT date_format(add_months(TIMESTAMP '{as_of}', -1), 'yyyy-MM')").first()[0]
    return reports.write_coop_monthly_statistics(stats, os.path.join(out_dir, f"coop_statistics_{month}"))


def run_violation_quarantine_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write every validator's violations to one quarantine table partitioned by validator."""
    t = Tables(spark, data_dir)
    rows = quality.all_violations(t.filings, t.businesses, t.parties, t.share_class_versions)
    rows.write.mode("overwrite").partitionBy("validator").parquet(os.path.join(out_dir, "quarantine"))
    return quality.violation_summary(t.filings, t.businesses, t.parties, t.share_class_versions)


def _stored_cursor(spark: SparkSession, path: str) -> int:
    if not path_exists(spark, path):
        return 0
    value = spark.read.schema(CURSOR_SCHEMA).parquet(path).agg(F.max("cursor")).first()[0]
    return int(value or 0)


def run_inbound_sync_job(spark: SparkSession, data_dir: str, state_dir: str) -> DataFrame:
    """Hourly: store legacy filings made after the stored cursor as legacy-sourced registry filings and
    advance the cursor only past the events handled."""
    t = Tables(spark, data_dir)
    cursor_path = os.path.join(state_dir, "inbound_cursor")
    cursor = _stored_cursor(spark, cursor_path)
    delta = legacy.inbound_sync_delta(t.legacy_events, t.businesses, t.filings, cursor)
    rebuilt = (migration.legacy_filings(t.legacy_events, t.legacy_parties)
               .join(delta.select("event_id", "business_id"), "event_id")
               .withColumn("source", F.lit("LEGACY")).withColumn("status", F.lit("COMPLETED")))
    rebuilt.write.mode("overwrite").parquet(os.path.join(state_dir, "inbound_filings", f"after={cursor}"))
    handled = spark.read.parquet(os.path.join(state_dir, "inbound_filings", f"after={cursor}"))
    handled.agg(F.coalesce(F.max("event_id"), F.lit(cursor)).alias("cursor")).write.mode("append").parquet(cursor_path)
    return handled


def run_outbound_sync_job(spark: SparkSession, data_dir: str, state_dir: str) -> DataFrame:
    """Hourly: write the legacy events of each sendable filing and skip a business's later filings after a failure.

    The events name their filings. They are the only record of what was sent, so a run that stops sends
    nothing twice; filings without events, or whose events need manual handling, are recorded without an event_id. The cursor is stored.
    """
    t = Tables(spark, data_dir)
    events_path = os.path.join(state_dir, "legacy_events")
    links = (spark.read.schema(LINKS_SCHEMA).parquet(events_path).select("filing_id").distinct().checkpoint()
             if path_exists(spark, events_path) else None)
    outcome = migration.advance_sync_cursor(t.filings, t.businesses, t.legacy_events, links).checkpoint()
    sent = outcome.where(F.col("outcome") == "SENT").select("filing_id")
    events = sent.join(migration.to_legacy_events(t.filings, t.businesses), "filing_id", "left")
    events.withColumn("event_id", F.when(~F.col("rejected"), F.xxhash64("filing_id", "position"))).write.mode("append").parquet(events_path)
    outcome.where("cursor is not null").select("cursor").distinct().write.mode("append").parquet(os.path.join(state_dir, "outbound_cursor"))
    return outcome
