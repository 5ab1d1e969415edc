"""Hand-made cases for calendar rules, body parsing, chains and version history."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerfold.functions.calendar import add_months_rolled, add_ymd_rolled
from ledgerfold.plans.filings import correction_chains, explode_legal_filings, extract_filing_fields
from ledgerfold.plans.temporal import build_version_history
from ledgerfold.sources.tables import schema_of

UTC = dt.timezone.utc


def _businesses(spark, rows):
    cols = [c.split()[0] for c in schema_of("businesses").split(", ")]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, schema_of("businesses"))


def _filings(spark, rows):
    cols = [c.split()[0] for c in schema_of("filings").split(", ")]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, schema_of("filings"))


def test_rolled_calendar_steps(spark):
    df = spark.createDataFrame([(dt.date(2020, 2, 29),), (dt.date(2021, 1, 31),)], "d date")
    got = [r[0] for r in df.select(add_months_rolled(F.col("d"), 12)).collect()]
    assert got == [dt.date(2021, 3, 1), dt.date(2022, 1, 31)]
    ts = spark.createDataFrame([(dt.datetime(2020, 12, 31, 10, 0, tzinfo=UTC),)], "t timestamp")
    shifted = ts.select(add_ymd_rolled(F.col("t"), years=1, months=2, days=1)).first()[0]
    assert shifted == dt.datetime(2022, 3, 2, 10, 0)


def test_sections_ignore_spacing_and_unknown_keys(spark):
    # Made-up bodies: the same content written compactly, spaced, with escapes, and malformed.
    compact = '{"filing":{"header":{"name":"annualReport"},"annualReport":{"annualReportDate":"2020-01-02"},"x":{"a":1}}}'
    spaced = '{ "filing" : { "header" : { "name" : "annualRep\\u006frt" } , "annualReport" : { "annualReportDate" : "2020-01-02" } } }'
    empty_section = '{"filing":{"header":{"name":"changeOfAddress"},"changeOfAddress":{},"correction":{"correctedFilingId":"7"}}}'
    f = _filings(spark, [{"id": 1, "filing_json": compact}, {"id": 2, "filing_json": spaced},
                         {"id": 3, "filing_json": "{not json"}, {"id": 4, "filing_json": None},
                         {"id": 5, "filing_json": empty_section}])
    rows = sorted((r.filing_id, r.position, r.section, r.header_name) for r in explode_legal_filings(f).collect())
    assert rows == [(1, 0, "annualReport", "annualReport"), (2, 0, "annualReport", "annualReport"),
                    (5, 0, "correction", "changeOfAddress")]
    fields = {r.filing_id: r for r in extract_filing_fields(f).collect()}
    assert fields[1].ar_date == dt.date(2020, 1, 2)
    assert fields[5].corrected_filing_id is None
    assert fields[3].header_name is None


def test_correction_chains_follow_links_and_stop_on_cycles(spark):
    f = _filings(spark, [
        {"id": 1, "parent_filing_id": 2}, {"id": 2, "parent_filing_id": 3}, {"id": 3},
        {"id": 10, "parent_filing_id": 11}, {"id": 11, "parent_filing_id": 10},
        {"id": 20, "parent_filing_id": 999},
    ])
    got = {r.filing_id: (r.final_filing_id, r.depth, r.cyclic) for r in correction_chains(f).collect()}
    assert got[1] == (3, 2, False)
    assert got[2] == (3, 1, False)
    assert got[10] == (11, 1, True)
    assert got[20] == (20, 0, False)


def test_version_history_laws(spark):
    log = spark.createDataFrame(
        [(1, 10, 0), (1, 20, 1), (1, 30, 2), (2, 15, 0), (2, 15, 0), (3, 5, 0), (3, 50, 1)],
        "id bigint, transaction_id bigint, operation_type int")
    full = {(r.id, r.transaction_id): (r.end_transaction_id, r.is_current)
            for r in build_version_history(log).collect()}
    assert full[(1, 10)] == (20, False) and full[(1, 30)] == (None, False)
    assert full[(2, 15)] == (None, True) and full[(3, 50)] == (None, True)
    # Replaying in two parts (later changes closing earlier ones) gives the same rows.
    first = build_version_history(log.where("transaction_id < 25"))
    second = build_version_history(log)
    merged = {(r.id, r.transaction_id): r.end_transaction_id for r in first.collect()}
    for k, v in {(r.id, r.transaction_id): r.end_transaction_id for r in second.collect()}.items():
        if k in merged and merged[k] is None:
            merged[k] = v
        merged.setdefault(k, v)
    assert merged == {k: v[0] for k, v in full.items()}
