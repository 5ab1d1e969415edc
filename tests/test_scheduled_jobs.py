"""Scheduled jobs write and publish what they compute, and reruns do not duplicate output."""

import os

from pyspark.sql import functions as F

from ledgerfold.plans import jobs


def test_due_filings_publish_one_message_per_row(spark, sf_dir, tmp_path):
    due = jobs.run_due_filings_job(spark, sf_dir, str(tmp_path))
    folder = [d for d in os.listdir(tmp_path) if d.startswith("due_filings_")][0]
    msgs = spark.read.json(os.path.join(tmp_path, folder))
    assert msgs.count() == due.count() > 0
    assert msgs.select("payload.filing.id").distinct().count() == due.count()


def test_inbound_sync_advances_cursor_and_reruns_find_nothing(spark, sf_dir, tmp_path):
    state = str(tmp_path / "inbound")
    first = jobs.run_inbound_sync_job(spark, sf_dir, state)
    assert first.count() > 0
    assert jobs.run_inbound_sync_job(spark, sf_dir, state).count() == 0


def test_quarantine_is_written_by_validator(spark, sf_dir, tmp_path):
    summary = jobs.run_violation_quarantine_job(spark, sf_dir, str(tmp_path))
    q = spark.read.parquet(str(tmp_path / "quarantine"))
    assert q.count() == summary.agg(F.sum("violations")).first()[0]


def test_version_history_job_writes_both_tables(spark, sf_dir, tmp_path):
    jobs.run_build_version_history_job(spark, sf_dir, str(tmp_path))
    versions = spark.read.parquet(str(tmp_path / "business_versions" / "data"))
    current = spark.read.parquet(str(tmp_path / "businesses" / "data"))
    assert current.count() == current.select("id").distinct().count() > 0
    assert versions.where("end_transaction_id IS NULL").select("id").distinct().count() == \
        versions.select("id").distinct().count()
