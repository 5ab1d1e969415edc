"""Nothing is cut, dropped or sent twice. All rows are made up for these tests."""

import json
from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerfold.functions.names import is_blank
from ledgerfold.plans import apply, documents, filings, snapshots, structures
from ledgerfold.sources.sinks import publish_once
from ledgerfold.sources.tables import schema_of


def rows(spark, table, *values):
    """A table with its full schema; columns that are not given are null."""
    schema = StructType.fromDDL(schema_of(table))
    return spark.createDataFrame([tuple(v.get(f.name) for f in schema.fields) for v in values], schema)


def at(text):
    return datetime.fromisoformat(text)


def filing(filing_id, kind, effective="2020-01-01", business_id=1, **body):
    return {"id": filing_id, "business_id": business_id, "filing_type": kind, "status": "COMPLETED", "transaction_id": filing_id,
            "filing_date": at("2020-01-01"), "effective_date": effective and at(effective), "filing_json": json.dumps({"filing": body})}


def test_import_keeps_all_columns(spark):
    old = rows(spark, "businesses", {"id": 1, "legal_name": "OLD", "tax_id": "1"}, {"id": 2, "legal_name": "KEPT", "tax_id": "2"})
    new = rows(spark, "businesses", {"id": 1, "legal_name": "NEW", "tax_id": "3"})
    merged = snapshots.import_snapshot(old, new)
    assert merged.columns == old.columns
    assert sorted((r.id, r.legal_name, r.tax_id) for r in merged.collect()) == [(1, "NEW", "3"), (2, "KEPT", "2")]


def test_filings_before_1800_are_found(spark):
    ledger = rows(spark, "filings", filing(1, "annualReport", "1750-05-01"), filing(2, "annualReport", "1900-05-01"))
    got = {r[0]: r[1] for r in filings.previous_completed_filing(ledger).select("filing_id", "previous_filing_id").collect()}
    assert got[2] == 1


def test_corrections_found_no_business_and_unnamed_ones_get_numbers(spark):
    business, section = {"identifier": "BC0000008", "legalType": "BC"}, {"nameRequest": {"legalType": "BC"}}
    ledger = rows(spark, "filings", filing(1, "incorporationApplication", business=business, incorporationApplication=section),
                  filing(2, "correction", business=business, incorporationApplication=section, correction={"correctedFilingId": 1}))
    assert [(r.filing_id, r.legal_name) for r in apply.apply_incorporations(ledger).collect()] == [(1, "0000008 B.C. LTD.")]


def test_replay_puts_filings_without_effective_date_first(spark):
    business = {"identifier": "BC0000008", "legalType": "BC"}
    ledger = rows(spark, "filings", filing(1, "changeOfName", business=business, changeOfName={"legalName": "LATER"}),
                  filing(2, "changeOfName", None, business=business, changeOfName={"legalName": "FIRST"}))
    names = structures.replay_ledger(ledger).where("element = 'legal_name'").collect()
    assert {(r.value, r.to_filing_id) for r in names} == {("FIRST", 1), ("LATER", None)}


def test_messages_about_a_business_are_routed(spark):
    message = {"message_id": "m", "subject": "entity.email", "payload": json.dumps({"email": {"type": "annualReport", "option": "reminder", "businessId": 5}})}
    out = documents.notification_outbox(rows(spark, "queue_messages", message), rows(spark, "filings"), rows(spark, "businesses", {"id": 5, "legal_name": "FIVE"}),
                                        rows(spark, "parties"), rows(spark, "party_role_versions")).collect()
    assert len(out) == 1 and out[0].subject.startswith("FIVE")


def test_tabs_and_newlines_are_blank(spark):
    texts = spark.createDataFrame([("\t\n ", True), ("", True), (None, True), (" a\n", False)], "text string, blank boolean")
    assert texts.where(is_blank(F.col("text")) != F.col("blank")).count() == 0


def test_a_finished_run_is_published_once(spark, tmp_path):
    for _ in range(2):
        publish_once(spark.range(3), "entity.email", str(tmp_path / "run"))
    assert spark.read.text(str(tmp_path / "run")).count() == 3
