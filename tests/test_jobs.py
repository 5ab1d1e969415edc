"""Jobs with side effects: restartable streams, reruns that add nothing, written reports."""

import os

from pyspark.sql import functions as F

from ledgerfold.plans import jobs, reports, snapshots
from ledgerfold.sources.tables import Tables
from ledgerfold.streaming import events, messages, payments


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_payment_stream_equals_batch_rule_and_survives_restart(spark, sf_dir, tmp_path):
    t = Tables(spark, sf_dir)
    state = str(tmp_path / "payments")
    first = payments.run_payment_stream_job(spark, sf_dir, state)
    again = payments.run_payment_stream_job(spark, sf_dir, state)
    batch = payments.settle_payments(payments.token_progress(payments.payment_messages(t.queue_messages)), t.filings)
    cols = ("payment_id", "filing_id", "outcome", "release")
    assert _rows(first, *cols) == _rows(again, *cols) == _rows(batch, *cols)
    published = spark.read.json(os.path.join(state, "published"))
    assert published.count() == published.select("payload.filing.id").distinct().count() > 0


def test_message_tracker_restart_does_not_double_count(spark, sf_dir, tmp_path):
    state = str(tmp_path / "tracker")
    one = messages.stream_tracker(spark, sf_dir, state)
    two = messages.stream_tracker(spark, sf_dir, state)
    batch = messages.track_messages(messages.email_messages(Tables(spark, sf_dir).queue_messages))
    cols = ("message_id", "message_type", "seen_count")
    assert _rows(one, *cols) == _rows(two, *cols) == _rows(batch, *cols)
    assert one.where(F.col("seen_count") > 1).count() > 0


def test_entity_events_are_appended_once(spark, sf_dir, tmp_path):
    state = str(tmp_path / "events")
    first = events.stream_entity_events_to(spark, sf_dir, state).count()
    second = events.stream_entity_events_to(spark, sf_dir, state)
    assert second.count() == first == second.select("filing_id").distinct().count()


def test_daily_report_has_titles_and_no_data_lines(spark, sf_dir, tmp_path):
    t = Tables(spark, sf_dir)
    report = reports.daily_filing_report(t.filings, t.businesses, t.users, "2026-06-01", "2026-06-30")
    path = reports.write_daily_filing_report(report, str(tmp_path / "daily"))
    text = "".join(open(os.path.join(path, "data", f)).read() for f in sorted(os.listdir(os.path.join(path, "data")))
                   if f.startswith("part-"))
    for title in ("incorporations", "benefit_alterations", "bc_alterations"):
        assert title in text
    assert os.path.exists(os.path.join(path, "_PUBLISHED"))


def test_purging_twice_removes_nothing_the_second_time(spark, sf_dir):
    t = snapshots.load_closure_tables(spark, sf_dir)
    once = snapshots.purged_tables(t)
    report = {r.table_name: r.rows_removed for r in snapshots.purge_businesses(once).collect()}
    assert set(report.values()) == {0}


def test_import_twice_gives_the_same_table(spark, sf_dir):
    t = Tables(spark, sf_dir)
    incoming = snapshots.cooperative_versions_as_incoming(t.business_versions)
    once = snapshots.import_snapshot(t.businesses, incoming)
    twice = snapshots.import_snapshot(once, incoming)
    cols = snapshots.IMPORT_COLUMNS
    assert _rows(once, *cols) == _rows(twice, *cols)
    assert once.count() == once.select("id").distinct().count()


def test_message_tracker_records_status_and_cuts_errors(spark, sf_dir, tmp_path):
    t = Tables(spark, sf_dir)
    some = messages.track_messages(messages.email_messages(t.queue_messages)).limit(3).select(
        "message_id", F.lit("x" * 1500).alias("error"))
    out = messages.run_message_tracker_job(spark, sf_dir, str(tmp_path / "tracker"), some)
    failed = out.where(F.col("status") == "FAILED")
    assert failed.count() == 3
    assert failed.agg(F.max(F.length("last_error"))).first()[0] == messages.LAST_ERROR_LIMIT
    assert out.where(F.col("attempts") < 1).count() == 0


def test_outbound_sync_sends_nothing_twice(spark, tiny_dir, tmp_path):
    state = str(tmp_path / "outbound")
    first = jobs.run_outbound_sync_job(spark, tiny_dir, state).where("outcome = 'SENT'").count()
    events = spark.read.parquet(os.path.join(state, "legacy_events"))
    count = events.count()
    assert first == events.select("filing_id").distinct().count() > 0
    assert events.where("size(opened) > 0").count() > 0
    assert jobs.run_outbound_sync_job(spark, tiny_dir, state).where("outcome = 'SENT'").count() == 0
    assert spark.read.parquet(os.path.join(state, "legacy_events")).count() == count
