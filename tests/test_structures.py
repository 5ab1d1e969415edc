"""Replay of whole structures, on small made-up ledgers with known answers."""

import json

from pyspark.sql import functions as F

from ledgerfold.plans import audits, structures
from ledgerfold.streaming import filer, payments, releases, retries
from ledgerfold.streaming.state import written
from tests.test_no_data_lost import at, filing, rows


def person(name, *roles, **more):
    return {"officer": {"firstName": name, **more}, "roles": [{"roleType": r} for r in roles]}


def office(street):
    return {"mailingAddress": {"streetAddress": street}}


def ledger(spark):
    """Loaded out of order; the first change has no date."""
    return rows(
        spark, "filings",
        filing(9, "incorporationApplication", None, incorporationApplication={
            "offices": {"registeredOffice": office("1 First"), "recordsOffice": office("2 First")},
            "parties": [person("ANN", "Director", "Incorporator"), person("BOB", "Director"), person("SUE", "Completing Party")],
            "shareStructure": {"shareClasses": [{"name": "A", "maxNumberOfShares": 10}, {"name": "B"}]},
            "nameTranslations": [{"name": "Un"}, {"name": "Deux"}]}),
        filing(4, "changeOfDirectors", "2002-01-01", changeOfDirectors={"directors": [
            {"officer": {"firstName": "ANNE", "prevFirstName": "ANN"}, "actions": ["nameChanged"]},
            {"officer": {"firstName": "CAT"}, "actions": ["appointed"]}]}),
        filing(5, "changeOfAddress", "2001-01-01", changeOfAddress={"offices": {"registeredOffice": office("3 Next")}}),
        filing(6, "alteration", "2003-01-01", alteration={"shareStructure": {"shareClasses": [{"name": "A", "maxNumberOfShares": 20}]},
                                                          "nameTranslations": [{"id": 1, "name": "Uno"}]}),
        filing(7, "changeOfDirectors", "2004-01-01", changeOfDirectors={"directors": [{"officer": {"firstName": "BOB"}, "actions": ["ceased"]}]}),
        filing(8, "changeOfDirectors", "2005-01-01", changeOfDirectors={"directors": [{"officer": {"firstName": "CAT"}}, {"officer": {"firstName": "DAN"}}]}),
        filing(10, "alteration", "2006-01-01", alteration={"nameTranslations": []}),
    )


HISTORY = {
    ("ADDRESS", None, "registeredOffice/mailingAddress", "1 First", 9, 5), ("ADDRESS", None, "registeredOffice/mailingAddress", "3 Next", 5, None),
    ("ADDRESS", None, "recordsOffice/mailingAddress", "2 First", 9, None),
    ("PARTY", "director", "ANN", None, 9, 4), ("PARTY", "director", "ANNE", None, 4, 8), ("PARTY", "director", "BOB", None, 9, 7),
    ("PARTY", "director", "CAT", None, 4, 8), ("PARTY", "director", "CAT", None, 8, None), ("PARTY", "director", "DAN", None, 8, None),
    ("CLASS", None, "A", "10", 9, 6), ("CLASS", None, "A", "20", 6, None), ("CLASS", None, "B", None, 9, 6),
    ("ALIAS", None, "UN", None, 9, 6), ("ALIAS", None, "DEUX", None, 9, 6), ("ALIAS", None, "UNO", "1", 6, 10),
}


def test_every_element_lasts_until_it_is_changed_ended_or_replaced(spark):
    found = structures.replay_ledger(ledger(spark)).where("kind != 'BUSINESS'").collect()
    assert {(r.kind, r.role, r.element, r.value, r.filing_id, r.to_filing_id) for r in found} == HISTORY and len(found) == len(HISTORY)
    detail = next(json.loads(r.detail) for r in found if r.value == "3 Next")
    assert detail["street"] == "3 Next"


def test_filings_applied_one_by_one_give_the_same_result(spark):
    filings = ledger(spark)
    stored = spark.createDataFrame([], filer.ELEMENTS)
    for number in (9, 5, 4, 6, 7, 8, 10):
        after = filer.apply_filings(stored, filings.where(F.col("id") == number)).where("until is null")
        stored = spark.createDataFrame(after.collect(), filer.ELEMENTS)
    left = {(r.kind, r.role or None, r.element, r.value, r.filing_id, None) for r in stored.where("kind != 'BUSINESS'").collect()}
    assert left == {x for x in HISTORY if x[-1] is None}


def message(number, filing_id):
    payload = json.dumps({"filing": {"id": filing_id}})
    return {"message_id": f"m{number}", "subject": "entity.filer", "payload": payload, "delivery_count": 1}


def test_filer_keeps_state_between_batches_and_applies_paid_filings_once(spark, tmp_path):
    filings = ledger(spark).withColumn("status", F.lit("PAID"))
    batches = [[message(1, 9), message(2, 5), message(3, None), message(4, 999)], [message(5, 9), message(6, 6)]]
    handle = filer._apply_batch(filings, str(tmp_path))
    for number in (0, 0, 1, 1):  # each batch is tried twice, as after a stop
        handle(filer.classify_filer_messages(rows(spark, "queue_messages", *batches[number]), filings), number)
    outcomes = written(spark, f"{tmp_path}/outcomes", filer.OUTCOME_SCHEMA)
    results = {r.filing_id: (r.messages, r.outcome) for r in filer.filer_results(outcomes).collect()}
    assert results == {9: (2, "APPLIED"), 5: (1, "APPLIED"), 6: (1, "APPLIED"), 999: (1, "NOT_FOUND")}
    left = {(r.element, r.value, r.filing_id) for r in filer.stored_elements(str(tmp_path)).rows(spark).where("kind in ('ADDRESS', 'CLASS')").collect()}
    assert left == {("registeredOffice/mailingAddress", "3 Next", 5), ("recordsOffice/mailingAddress", "2 First", 9), ("A", "20", 6)}


def test_requests_are_counted_once_and_until_they_are_acknowledged(spark, tmp_path):
    attempt = lambda i, filing_id, day, acknowledged=None: {"id": i, "business_id": 1, "request_type": "GET_BN", "filing_id": filing_id,
                                                            "attempted_at": at(f"2020-01-{day:02}"), "acknowledged": acknowledged}
    tries = [attempt(1, 1, 3, True), attempt(2, 1, 2), attempt(2, 1, 2), attempt(3, 1, 5, False), *(attempt(10 + i, None, 1 + i) for i in range(9))]
    rows(spark, "tax_authority_responses", *tries).coalesce(1).write.parquet(str(tmp_path / "feed"))
    (tmp_path / "tables").mkdir()
    next((tmp_path / "feed").glob("*.parquet")).rename(tmp_path / "tables" / "tax_authority_responses.parquet")
    for _ in range(2):  # the second run finds nothing new
        found = retries.stream_request_retries(spark, str(tmp_path / "tables"), str(tmp_path / "state")).collect()
        assert {(r.filing_id, r.retry_count, r.done, r.exhausted) for r in found} == {(1, 1, True, False), (None, 8, False, True)}


def test_payment_job_runs_again_after_releasing_nothing(spark, tmp_path):
    tables, state = tmp_path / "tables", str(tmp_path / "state")
    tables.mkdir()
    paid = {"message_id": "p1", "subject": "entity.filing.payment", "payload": json.dumps({"paymentToken": {"id": "77", "statusCode": "COMPLETED"}}), "delivery_count": 1}
    rows(spark, "queue_messages", paid).coalesce(1).write.parquet(str(tmp_path / "feed"))
    next((tmp_path / "feed").glob("*.parquet")).rename(tables / "queue_messages.parquet")
    waiting = filing(1, "annualReport", "2030-01-01") | {"status": "PENDING", "payment_id": "77"}
    rows(spark, "filings", waiting).write.parquet(str(tables / "filings.parquet"))
    sent = lambda: spark.read.schema(payments.PUBLISHED_SCHEMA).json(f"{state}/published").count()
    for as_of, expected in (("2026-01-01", 0), ("2026-01-02", 0), ("2031-01-01", 1), ("2031-01-02", 1)):
        payments.run_payment_stream_job(spark, str(tables), state, as_of)
        assert sent() == expected


def test_releases_wait_for_their_time_and_for_unknown_filings(spark, tmp_path):
    """One filing is stored only after its payment, one takes effect later, one long after pandas' last timestamp."""
    feed, state = tmp_path / "payments", str(tmp_path / "state")
    known = [("late", 2, at("2020-01-01")), ("far", 3, at("3000-01-01T00:00:00.000001")), ("soon", 4, at("2025-01-01"))]

    def run(now, payments_in, filings):
        spark.createDataFrame(payments_in, releases.PAID).write.mode("append").parquet(str(feed))
        stream = spark.readStream.schema(releases.PAID).parquet(str(feed))
        found = releases.release_in_time(stream, spark.createDataFrame(filings, "payment_id string, filing_id bigint, effective_date timestamp"), state, at(now))
        sent = spark.read.schema(payments.PUBLISHED_SCHEMA).json(f"{state}/published").select("payload.filing.id").collect()
        return {r.payment_id: (r.filing_id, r.paid_at, r.release_at, r.released) for r in found.collect()}, sorted(r.id for r in sent)

    found, sent = run("2021-01-01", [("late", at("2020-05-01")), ("far", at("2020-06-01")), ("soon", at("2020-06-01"))], known[1:])
    assert found["late"] == (None, at("2020-05-01"), None, False) and found["far"] == (3, at("2020-06-01"), known[1][2], False) and sent == []
    found, sent = run("2021-01-02", [("soon", at("2020-06-01"))], known)
    assert found["late"] == (2, at("2020-05-01"), at("2020-05-01"), True) and not found["soon"][3] and sent == [2]
    found, sent = run("2025-01-01", [("late", at("2020-04-01"))], known)
    assert found["late"] == (2, at("2020-04-01"), at("2020-04-01"), True)
    assert found["soon"] == (4, at("2020-06-01"), at("2025-01-01"), True) and not found["far"][3] and sent == [2, 4]


def test_drift_between_ledger_and_registry(spark):
    filings = ledger(spark)
    address = lambda i, kind, street: {"id": i, "business_id": 1, "office_type": kind, "address_type": "mailing", "street": street, "transaction_id": 1, "operation_type": 0}
    stored = audits.stored_elements(
        rows(spark, "businesses", {"id": 1, "legal_name": "X", "state": " active"}), rows(spark, "address_versions", address(1, "registeredOffice", " 3 NEXT"), address(2, "recordsOffice", "9 Other")),
        rows(spark, "party_role_versions", *({"id": i, "business_id": 1, "party_id": i, "role": "director", "transaction_id": 1, "operation_type": 0} for i in (1, 2))),
        rows(spark, "parties", {"id": 1, "first_name": "Cat"}, {"id": 2, "first_name": "EVE"}), rows(spark, "share_class_versions"))
    found = audits.ledger_drift(structures.replay_ledger(filings), stored, rows(spark, "businesses", {"id": 1})).collect()
    assert {tuple(r)[1:] for r in found} == {
        ("ADDRESS", "RECORDSOFFICE/MAILINGADDRESS", "DIFFERS"), ("PARTY", "DAN", "MISSING"), ("PARTY", "EVE", "EXTRA"), ("CLASS", "A", "MISSING")}
