"""Name requests, legacy structures and comments, on small made-up tables with known answers."""

from ledgerfold.plans import documents, legacy_structures, name_requests
from tests.test_no_data_lost import at, filing, rows


def request(number, state, flag=None, names=(), expires=None, request_id=None):
    return {"id": request_id or number, "nr_number": f"NR {number}", "request_type_cd": "CR", "state": state, "consent_flag": flag,
            "expiration_date": expires and at(expires), "names": [dict(zip(("name", "state"), n)) for n in names]}


def test_name_requests_are_judged_by_state_consent_and_expiry(spark):
    requests = rows(
        spark, "name_requests", request(1, "APPROVED", names=[("NO", "REJECTED"), ("YES LTD.", "APPROVED"), ("SPARE", "APPROVED")], expires="2021-01-01"),
        request(2, "CONDITIONAL", "Y", [("WAITS", "CONDITION")]), request(3, "CONDITIONAL", "R", [("WRONG", "APPROVED"), ("MAY", "CONDITION")], "2019-01-01"),
        request(4, "CONDITIONAL", " ", [(None, "CONDITION")]), request(5, "EXPIRED", names=[("LATE", "APPROVED")]), request(6, "REJECTED"),
        request(6, "APPROVED", names=[("NEWER", "APPROVED")], request_id=60))
    ask = lambda i, section="alteration", name=None: filing(i, section, "2020-01-01", **{section: {"nameRequest": {"nrNumber": f"NR {i}", "legalName": name}}})
    ledger = rows(spark, "filings", ask(1, name="Yes Ltd."), *(ask(i) for i in range(2, 7)), ask(7, "registration"), filing(8, "annualReport"))
    got = {r.filing_id: (r.consumable, r.consent_required, r.consent_received, r.approved_name, r.expired) for r in name_requests.name_request_status(ledger, requests).collect()}
    assert got == {
        1: (True, None, None, "YES LTD.", False), 2: (False, True, False, "WAITS", False), 3: (True, True, True, "MAY", True),
        4: (True, False, None, None, False), 5: (False, None, None, None, True), 6: (True, None, None, "NEWER", False), 7: (False, None, None, None, None)}
    assert name_requests.name_request_status(ledger, requests).where("same_name").select("filing_id").collect() == [(1,)]


def test_legacy_structures_now_and_by_event(spark):
    held = lambda key, i, start, end=None, **more: {key: i, "start_event_id": start, "end_event_id": end, **more}
    share = held("share_class_id", 7, 1, 3, class_nme="A", max_share_ind="N", share_quantity=50, par_value_ind="N", par_value_amt=2.0, spec_rights_ind="Y",
                 series=[{"series_id": 1, "series_nme": "A1", "max_share_ind": "Y", "share_quantity": 9, "spec_right_ind": None}])
    corporation = {
        "corp_num": " BC1", "states": [], "restrictions": [], "resolutions": [held("resolution_id", 1, 2, resolution_dt=at("2001-02-03"))],
        "names": [held("corp_name_id", 1, 1, 2, corp_name_typ_cd="CO", corp_nme="OLD"), held("corp_name_id", 2, 2, corp_name_typ_cd="XX", corp_nme="NEW")],
        "offices": [held("office_id", 5, 1, office_typ_cd="RG")], "share_classes": [share]}
    empty = {"corp_num": "BC2", "states": [], "restrictions": [], "resolutions": [], "names": [], "offices": [], "share_classes": []}
    got = {(r.corp_num, r.event_id): r for r in legacy_structures.legacy_structures(rows(spark, "legacy_corporations", corporation, empty)).collect()}
    assert set(got) == {("BC1", None), ("BC1", 1), ("BC1", 2), ("BC2", None)}
    now, first, second = (got["BC1", e] for e in (None, 1, 2))
    assert [(n.name_type, n.name) for n in now.names] == [("XX", "NEW")] and [o.office_type for o in now.offices] == ["registeredOffice"]
    assert now.share_classes == [] and len(now.resolutions) == 1
    a = first.share_classes[0]
    assert (a.has_maximum, a.max_shares, a.has_par_value, a.par_value, a.has_special_rights) == (True, 50, False, None, True)
    assert (a.series[0].has_maximum, a.series[0].max_shares) == (False, None)
    assert [n.name for n in first.names] == ["OLD"] and [n.name for n in second.names] == ["NEW"] and second.offices == []


def test_threads_hold_written_and_generated_comments(spark):
    ledger = rows(spark, "filings", filing(1, "annualReport"), filing(2, "correction", correction={"correctedFilingId": 1, "comment": "typo"}))
    comments = rows(spark, "comments", {"id": 1, "filing_id": 1, "author_id": 5, "text": "checked"}, {"id": 2, "business_id": 1, "text": None})
    users = rows(spark, "users", {"id": 5, "username": "idir/ann"})
    got = {(r.filing_id, r.business_id, r.author, (r.comment or "")[:7]) for r in documents.comment_threads(ledger, comments, users).collect()}
    assert got == {(1, 1, "ann", "checked"), (None, 1, "Registry Staff", ""), (2, 1, "Registry Staff", "Correct"), (1, 1, "Registry Staff", "This fi")}


def test_revisions_hold_the_structures_of_their_time(spark):
    ledger = rows(spark, "filings", filing(1, "incorporationApplication"), filing(5, "changeOfAddress"),
                  {"id": 9, "business_id": 1, "status": "PAID", "filing_json": "{}", "tech_correction_json": '{"a": 1}'})
    address = lambda i, street, since, until=None: {"id": i, "business_id": 1, "office_id": 1, "office_type": "registeredOffice", "address_type": "mailing",
                                                    "street": street, "transaction_id": since, "end_transaction_id": until, "operation_type": 0}
    business = {"id": 1, "legal_name": "ONE", "transaction_id": 1, "operation_type": 0}
    got = {r.filing_id: r for r in documents.filing_revisions(
        ledger, rows(spark, "business_versions", business), rows(spark, "address_versions", address(1, "Old St", 1, 5), address(1, "New St", 5)),
        rows(spark, "party_role_versions", {"id": 1, "business_id": 1, "party_id": 3, "role": "director", "transaction_id": 5, "operation_type": 0}),
        rows(spark, "parties", {"id": 3, "first_name": "ANN"}),
        rows(spark, "share_class_versions", {"id": 4, "business_id": 1, "name": "A", "transaction_id": 1, "end_transaction_id": 5, "operation_type": 0})).collect()}
    assert [[o.street for o in got[i].offices] for i in (1, 5)] == [["Old St"], ["New St"]]
    assert [[p.first_name for p in got[i].parties] for i in (1, 5)] == [[], ["ANN"]]
    assert [[c.name for c in got[i].share_classes] for i in (1, 5)] == [["A"], []]
    assert (got[9].source, got[9].body, got[9].offices) == ("technical_correction", '{"a": 1}', None)
