"""What filings do to the registry, on small made-up ledgers with known answers."""

import json

from ledgerfold.plans import apply, checks, diffs, documents, permissions
from tests.test_no_data_lost import at, filing, rows


def role(role_id, party_id, kind, joined, left=None):
    return {"id": role_id, "business_id": 1, "party_id": party_id, "role": kind, "appointment_date": at(joined),
            "cessation_date": left and at(left), "transaction_id": 1, "operation_type": 0}


def version(legal_type, since, until=None, state="ACTIVE", business_id=1):
    return {"id": business_id, "legal_type": legal_type, "state": state, "transaction_id": since,
            "end_transaction_id": until, "operation_type": 0}


def test_legacy_rosters_are_compared_in_ledger_order(spark):
    def roster(filing_id, day, *names, **more):
        return filing(filing_id, "changeOfDirectors", day, header={"source": "LEGACY"}, changeOfDirectors={
            "directors": [{"officer": {"firstName": n}, **more} for n in names]})

    ledger = rows(spark, "filings", roster(12, "2001-01-01", "ANN", "BOB"), roster(11, "2002-01-01", "BOB", "CAT"),
                  roster(13, "2003-01-01", "CAT", "DAN"), roster(14, "2004-01-01", "CAT", actions=["nameChanged"]))
    parties = rows(spark, "parties", *({"id": i, "first_name": n} for i, n in enumerate(["ANN", "BOB", "CAT", "DAN", "EVE"])))
    roles = rows(spark, "party_role_versions", role(1, 0, "director", "2000-01-01"), role(2, 1, "director", "2001-01-01"),
                 role(3, 2, "director", "2002-01-01"), role(4, 3, "director", "2003-01-01"), role(5, 4, "director", "2002-06-01"))
    found = {(r.filing_id, r.name_key, r.action) for r in apply.apply_director_changes(ledger, roles, parties).collect()}
    assert found == {(12, "ANN", "KEEP"), (12, "BOB", "APPOINT"), (11, "ANN", "CEASE"), (11, "BOB", "KEEP"), (11, "CAT", "APPOINT"),
                     (13, "BOB", "CEASE"), (13, "EVE", "CEASE"), (13, "CAT", "KEEP"), (13, "DAN", "APPOINT"), (14, "CAT", "RENAME")}


def test_registration_changes_cease_only_earlier_members_and_once(spark):
    def change(filing_id, day, *party_ids):
        return filing(filing_id, "changeOfRegistration", day,
                      changeOfRegistration={"parties": [{"officer": {"id": i}} for i in party_ids]})

    ledger = rows(spark, "filings", change(1, "2001-01-01", 11), change(2, "2002-01-01"), change(3, "2003-01-01", 12),
                  change(4, "2004-01-01", 12))
    roles = rows(spark, "party_role_versions", role(1, 10, "partner", "2000-01-01"), role(2, 11, "partner", "2000-01-01"),
                 role(3, 12, "partner", "2003-01-01"), role(4, 13, "partner", "2005-01-01"),
                 role(5, 14, "partner", "2000-01-01", "2000-06-01"))
    out = apply.apply_registration_changes(ledger, roles).where("change = 'PARTY_CEASE'").collect()
    assert sorted((r.filing_id, r.party_id) for r in out) == [(1, 10), (3, 11)]


def test_submissions_are_judged_by_the_business_before_them(spark):
    businesses = rows(spark, "businesses", {"id": 1, "state": "HISTORICAL", "legal_type": "BEN"})
    versions = rows(spark, "business_versions", version("BEN", 1, 5), version("BEN", 5, state="HISTORICAL"))
    ledger = rows(spark, "filings", filing(1, "incorporationApplication"), filing(5, "dissolution"), filing(6, "annualReport"))
    out = permissions.allowed_filings(businesses, ledger, versions).where("kind = 'VIOLATION'").collect()
    assert [r.filing_id for r in out] == [6]


def test_display_names_follow_the_legal_type(spark):
    report = filing(4, "annualReport") | {"meta_data": '{"annualReport": {"annualReportFilingYear": 2019}}', "parent_filing_id": 5}
    ledger = rows(spark, "filings", filing(1, "registration", business_id=1), filing(2, "registration", business_id=2),
                  filing(3, "incorporationApplication", business_id=3), report,
                  filing(5, "correction", correction={"correctedFilingId": 4}), filing(6, "amendedNotice"))
    versions = rows(spark, "business_versions", version("SP", 1), version("GP", 1, business_id=2), version("BEN", 1, business_id=3))
    names = {r.filing_id: r.display_name for r in documents.filing_display_names(ledger, versions).collect()}
    assert names == {1: "BC Sole Proprietorship Registration", 2: "BC General Partnership Registration",
                     3: "BC Benefit Company Incorporation Application", 4: "Annual Report (2019) - Corrected",
                     5: "Correction - Annual Report (2019)", 6: "Amended Notice"}


def test_documents_follow_the_legal_type(spark):
    def applied(filing_id, kind, business_id, **meta):
        return filing(filing_id, kind, business_id=business_id) | {"meta_data": json.dumps({"legalFilings": [kind], **meta})}

    ledger = rows(spark, "filings", applied(1, "incorporationApplication", 1), applied(2, "incorporationApplication", 2),
                  applied(3, "alteration", 2), applied(4, "alteration", 2, alteration={"toLegalName": "NEW"}),
                  applied(5, "changeOfAddress", 1), applied(6, "changeOfAddress", 2) | {"paper_only": True},
                  applied(7, "changeOfAddress", 2) | {"status": "PAID", "payment_completion_date": at("2020-01-01")})
    versions = rows(spark, "business_versions", version("CP", 1), version("BEN", 1, business_id=2))
    found = {r.filing_id: sorted(r.documents) for r in documents.document_manifest(ledger, versions).collect()}
    assert found == {1: ["certificate", "certifiedMemorandum", "certifiedRules", "incorporationApplication"],
                     2: ["certificate", "incorporationApplication", "noticeOfArticles"],
                     3: ["alteration", "noticeOfArticles"], 4: ["alteration", "certificateOfNameChange", "noticeOfArticles"],
                     5: ["changeOfAddress"], 6: [], 7: ["changeOfAddress", "receipt"]}


def test_dissolution_types_depend_on_the_legal_type(spark):
    businesses = rows(spark, "businesses", {"id": 1, "legal_type": "CP"}, {"id": 2, "legal_type": "BC"})
    kinds = ["voluntary", "voluntaryLiquidation", "administrative"]
    ledger = rows(spark, "filings", *(filing(10 * b + i, "dissolution", business_id=b, dissolution={"dissolutionType": k})
                                      for b in (1, 2) for i, k in enumerate(kinds)))
    out = checks.validate_dissolutions(ledger, businesses).where("rule = 'DISSOLUTION_TYPE_INVALID'").collect()
    assert sorted(r.filing_id for r in out) == [12, 21, 22]


def test_added_and_removed_elements_are_named(spark):
    ledger = rows(spark, "filings", filing(1, "registration", registration={"parties": [{"id": 7, "a": 1}, {"id": 8}]}),
                  filing(2, "correction", correction={"correctedFilingId": 1},
                         registration={"parties": [{"id": 7, "a": 2}, {"id": 9}]}))
    out = {(r.kind, r.item, r.removed) for r in diffs.corrected_section_flags(ledger).collect()}
    assert out == {("party", "0", False), ("party", "8", True), ("party", "9", False)}
