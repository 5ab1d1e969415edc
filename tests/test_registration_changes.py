"""What registration changes alter, on a small made-up firm."""

from ledgerfold.plans.profiles import registration_changes
from tests.test_no_data_lost import filing, rows


def partner(name, party_id=None, role="Partner"):
    return {"officer": {"firstName": name, "id": party_id}, "roles": [{"roleType": role}]}


def version(name, begins, ends=None):
    return {"id": 1, "legal_name": name, "naics_code": "1", "transaction_id": begins, "end_transaction_id": ends, "operation_type": 0}


def address(street, begins, ends=None):
    return {"id": 5, "business_id": 1, "office_id": 7, "office_type": "businessOffice", "address_type": "mailing", "street": street,
            "transaction_id": begins, "end_transaction_id": ends, "operation_type": 0}


def test_renamed_new_and_ceased_partners_are_told_apart(spark):
    clerk = partner("CLERK", 9, "Completing Party")
    filings = rows(
        spark, "filings",
        filing(1, "registration", "2020-01-01", registration={"parties": [clerk, partner("ANN", 1), partner("BOB", 2), partner("CAT", 3), partner("DAN")]}),
        filing(2, "registrarsNotation", "2020-02-01", registrarsNotation={}),
        filing(3, "changeOfRegistration", "2020-03-01", changeOfRegistration={
            "parties": [partner("ANNE", 1), partner("CAT"), partner("DAN", 4), partner("EVE", 5)]}),
        filing(4, "changeOfRegistration", "2020-04-01", changeOfRegistration={"offices": {}}))
    found = registration_changes(filings, rows(spark, "address_versions", address("1 Old", 1, 3), address("2 New", 3)),
                                 rows(spark, "business_versions", version("OLD", 1, 4), version("NEW", 4)))
    assert sorted(tuple(r) for r in found.select("filing_id", "change", "old", "new").collect() if r.filing_id == 3) == [
        (3, "ADDRESS_MAILING", "1 Old", "2 New"), (3, "PARTY_CEASED", "BOB", None), (3, "PARTY_NEW", None, "EVE"), (3, "PARTY_RENAMED", "ANN", "ANNE")]
    assert [tuple(r) for r in found.where("filing_id = 4").select("change", "old", "new").collect()] == [("NAME", "OLD", "NEW")]
