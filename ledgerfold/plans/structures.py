"""What a business consists of, rebuilt from its filings: fields, addresses, people, share classes and translations.

Each completed filing is read once into changes of elements: it sets or ends
single ones, or replaces a whole list. Folding the changes in ledger order
(effective date, then filing id) gives every version of every element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.functions import filing_parts as fp
from ledgerfold.functions.json_body import get_array, get_date, get_object, get_str, is_object, parse_body
from ledgerfold.functions.names import party_name_key
from ledgerfold.operators.keyed_lists import END, REPLACE, SET, in_force
from ledgerfold.plans.apply import numbered_name
from ledgerfold.sources.tables import Tables

CHANGE = "op string, kind string, role string, element string, value string, detail string"
_CHANGES = f"array<struct<{CHANGE.replace(' string', ':string')}>>"

#: Sections whose lists replace what the business had, if they are not empty.
FULL_SECTIONS = ("incorporationApplication", "registration", "conversion", "transition", "alteration", "correction")
SECTIONS = (*FULL_SECTIONS, "changeOfRegistration", "changeOfAddress", "changeOfDirectors", "changeOfName", "dissolution", "annualReport")
#: Roles of people who only submit a filing and never belong to the business.
SUBMITTERS = ("completing_party", "incorporator")
_ABOUT_PEOPLE = ("officer_ref", "email", "delivery_address", "mailing_address")


def _change(op: str, kind: str, element: Column, value: Column | None = None, detail: Column | None = None, role: Column | None = None) -> Column:
    null = F.lit(None).cast("string")
    return F.struct(F.lit(op).alias("op"), F.lit(kind).alias("kind"), (F.lit("") if role is None else role).alias("role"), element.alias("element"),
                    (null if value is None else value.cast("string")).alias("value"), (null if detail is None else detail).alias("detail"))


def _changes(*changes: Column) -> Column:
    return F.array(*changes).cast(_CHANGES)


def _set(kind: str, replaces: Column, element: Column, role: Column | None = None, **content: Column) -> Column:
    """Sets an element; where a section's list ``replaces`` the old one, every element of it says so."""
    one = _change(SET, kind, element, role=role, **content)
    return F.when(replaces, _changes(_change(REPLACE, kind, F.lit(""), role=role), one)).otherwise(_changes(one))


def _addresses(s: Column, replaces: Column) -> Column:
    return F.flatten(F.transform(fp.offices(s, "$.offices"), lambda o: _set(
        "ADDRESS", replaces, F.concat(o["office_type"], F.lit("/"), o["address_type"], F.lit("Address")),
        value=o["address"]["street"], detail=F.to_json(o["address"]))))


def _custodial_office(s: Column) -> Column:
    """A dissolution names one office, where the records are kept."""
    def one(kind: str) -> Column:
        path = f"$.custodialOffice.{kind}Address"
        return F.when(is_object(s, path), _change(SET, "ADDRESS", F.lit(f"custodialOffice/{kind}Address"), get_str(s, f"{path}.streetAddress"),
                                                  F.to_json(fp.address(F.variant_get(s, path, "variant")))))
    return F.array_compact(_changes(one("mailing"), one("delivery")))


def _people(s: Column, replaces: Column) -> Column:
    """A change for each role of each listed party, without those who only submit the filing.

    A list of partners says nothing about directors: it replaces only the roles it names.
    """
    def one(p: Column) -> Column:
        roles = F.transform(p["roles"], lambda r: F.regexp_replace(F.lower(F.trim(r)), r"\s+", "_"))
        detail = F.to_json(F.struct(*(p[c].alias(c) for c in _ABOUT_PEOPLE)))
        return F.flatten(F.transform(F.filter(roles, lambda r: r.isNotNull() & ~r.isin(*SUBMITTERS)),
                                     lambda r: _set("PARTY", replaces, p["name_key"], role=r, detail=detail)))
    return F.flatten(F.transform(fp.parties(s, "$.parties"), one))


def _directors(s: Column) -> Column:
    """Appointed, renamed, re-addressed and ceased directors; a list without any action is the full roster."""
    none = F.array().cast("array<variant>")
    directors = F.coalesce(get_array(s, "$.directors"), none)
    names, director = ("FirstName", "MiddleInitial", "LastName"), F.lit("director")

    def actions(d: Column) -> Column:
        return F.transform(F.coalesce(get_array(d, "$.actions"), none), lambda a: F.try_variant_get(a, "$", "string"))

    def key(d: Column, earlier: bool) -> Column:
        now = [get_str(d, f"$.officer.{n[0].lower()}{n[1:]}") for n in names]
        if earlier:
            now = [F.coalesce(get_str(d, f"$.officer.prev{n}"), c) for n, c in zip(names, now)]
        return party_name_key(*now, get_str(d, "$.officer.organizationName"))

    def one(d: Column) -> Column:
        leaves = F.array_contains(actions(d), "ceased") | get_str(d, "$.cessationDate").isNotNull()
        party = fp.party(d)
        stays = _change(SET, "PARTY", key(d, False), detail=F.to_json(F.struct(*(party[c].alias(c) for c in _ABOUT_PEOPLE))), role=director)
        return _changes(_change(END, "PARTY", key(d, True), role=director),
                        F.when(leaves, _change(END, "PARTY", key(d, False), role=director)).otherwise(stays))

    roster = (F.size(directors) > 0) & F.forall(directors, lambda d: F.size(actions(d)) == 0)
    whole = F.when(roster, _changes(_change(REPLACE, "PARTY", F.lit(""), role=director))).otherwise(F.array().cast(_CHANGES))
    return F.concat(whole, F.flatten(F.transform(directors, one)))


def _classes(s: Column) -> Column:
    return F.flatten(F.transform(fp.share_classes(s, "$.shareStructure.shareClasses"),
                                 lambda c: _set("CLASS", F.lit(True), c["name"], value=c["max_shares"], detail=F.to_json(c))))


def _translations(s: Column) -> Column:
    """A list of translations names all that are left, even if it is empty."""
    found = F.transform(fp.name_translations(s, "$.nameTranslations"), lambda t: _change(SET, "ALIAS", t["name"], t["id"])).cast(_CHANGES)
    return F.when(get_array(s, "$.nameTranslations").isNotNull(), F.concat(_changes(_change(REPLACE, "ALIAS", F.lit(""))), found))


def _fields(section: Column, s: Column) -> Column:
    """Fields of the business itself that a section writes."""
    new, firm, gone = (section == n for n in ("incorporationApplication", "registration", "dissolution"))
    requested = (section == "alteration") & is_object(s, "$.nameRequest")
    effective = F.col("effective_date")
    values = {
        "legal_name": F.coalesce(F.when(section == "changeOfName", get_str(s, "$.legalName")), get_str(s, "$.nameRequest.legalName"),
                                 F.when(new | requested, numbered_name(F.col("identifier"))), F.when(firm, F.col("legal_name"))),
        "legal_type": F.coalesce(F.when(section == "alteration", get_str(s, "$.business.legalType")), get_str(s, "$.businessType"),
                                 F.when(new, get_str(s, "$.nameRequest.legalType")), F.when(new | firm, F.col("legal_type"))),
        "state": F.when(gone, "HISTORICAL").when(new | firm, "ACTIVE"),
        "founding_date": F.when(new, effective).when(firm, get_date(s, "$.startDate").cast("timestamp")),
        "dissolution_date": F.when(gone, effective),
        "last_ar_date": F.when(section == "annualReport", get_date(s, "$.annualReportDate")),
        "last_coa_date": F.when(section == "changeOfAddress", effective),
        "last_cod_date": F.when(section == "changeOfDirectors", effective),
        "naics_code": get_str(s, "$.business.naics.naicsCode"),
    }
    found = _changes(*(_change(SET, "BUSINESS", F.lit(n), c) for n, c in values.items()))
    return F.filter(found, lambda c: c["value"].isNotNull())


def element_changes(filings: DataFrame) -> DataFrame:
    """(business_id, filing_id, effective_date, op, kind, role, element, value, detail): all that the given filings change.

    kind is BUSINESS (element: a field), ADDRESS (office and address type), PARTY (the
    name, one row for each role), CLASS (share class) or ALIAS (translated name).
    Filings without a business or a readable body change nothing, nor do parties and
    classes without a name. Every body is parsed once and only changes leave the scan.
    """
    v, s, section = F.col("__body"), F.col("__section"), F.col("section")
    present = F.filter(F.array(*(F.struct(F.lit(n).alias("section"), F.variant_get(v, f"$.filing.{n}", "variant").alias("__section")) for n in SECTIONS)),
                       lambda x: get_object(x["__section"], "$").isNotNull())
    bodies = filings.where(F.col("business_id").isNotNull()).withColumn("__body", parse_body("filing_json"))
    header = [get_str(v, f"$.filing.business.{n}").alias(c) for n, c in (("identifier", "identifier"), ("legalName", "legal_name"), ("legalType", "legal_type"))]
    read = bodies.select("business_id", F.col("id").alias("filing_id"), "effective_date", *header, F.inline(present))
    full = section.isin(*FULL_SECTIONS)
    none = F.array().cast(_CHANGES)
    parts = [_fields(section, s), F.when(section == "changeOfDirectors", _directors(s)), F.when(section == "dissolution", _custodial_office(s)),
             _addresses(s, full), _people(s, full | (section == "changeOfRegistration")), F.when(full, _classes(s)), F.when(full, _translations(s))]
    found = read.select("business_id", "filing_id", "effective_date", F.inline(F.concat(*(F.coalesce(p, none) for p in parts))))
    return found.where(F.col("element").isNotNull())


def replay_ledger(filings: DataFrame) -> DataFrame:
    """Every version of everything that completed filings say about a business.

    One row for each element and filing that sets it: business_id, kind, role (of a
    party), element, value, detail (the whole element as JSON), filing_id and
    to_filing_id, the filing that ended the version, with both filings'
    transactions. Versions without to_filing_id are in force.
    """
    completed = filings.where(F.col("status") == "COMPLETED")
    changes = element_changes(completed).checkpoint()  # read several times; the bodies are parsed once
    return with_transactions(in_force(changes, ["business_id", "kind", "role"], "effective_date", "filing_id"), completed)


def with_transactions(versions: DataFrame, filings: DataFrame) -> DataFrame:
    """Versions of elements with the transactions of the filings that began and ended them."""
    begins = filings.select(F.col("id").alias("filing_id"), "transaction_id")
    ends = filings.select(F.col("id").alias("to_filing_id"), F.col("transaction_id").alias("end_transaction_id"))
    named = versions.withColumn("to_filing_id", F.col("until.cause"))
    return named.join(begins, "filing_id", "left").join(ends, "to_filing_id", "left").select(
        "business_id", "kind", F.when(F.col("role") != "", F.col("role")).alias("role"), "element", "value", "detail",
        "filing_id", "to_filing_id", "transaction_id", "end_transaction_id")


def run_replay_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry's addresses, people, share classes, translations and business fields, rebuilt from the ledger."""
    return replay_ledger(Tables(spark, data_dir).filings)
