"""Section validators beyond the core rule set, whole-filing validation, and firm compliance warnings.

Party and office lists of a body are mapped with ``transform``/``filter`` and
counted in place; only the industry-class title check joins, against the
broadcast classification list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerfold.functions import filing_parts as fp
from ledgerfold.functions.codes import country_code
from ledgerfold.functions.json_body import get_date, get_str, get_timestamp, is_object, may_have_keys, parse_body
from ledgerfold.functions.names import is_blank
from ledgerfold.operators.versions import current
from ledgerfold.plans import quality
from ledgerfold.plans.filings import explode_legal_filings
from ledgerfold.sources.tables import Tables

V = "__body"


def _bodies(filings: DataFrame, *keys: str) -> DataFrame:
    """Filings whose body may carry one of ``keys``, parsed; a malformed body is NULL, which holds no section."""
    return filings.where(may_have_keys("filing_json", *keys)).withColumn(V, parse_body("filing_json"))


def _with_role(parties: Column, role: str) -> Column:
    return F.filter(parties, lambda p: F.array_contains(p["roles"], role))


def _violations(df: DataFrame, checks: list[tuple[Column, Column | str, str]]) -> DataFrame:
    items = [F.when(F.coalesce(c, F.lit(False)), F.struct((F.lit(p) if isinstance(p, str) else p).alias("path"),
                                                          F.lit(r).alias("rule"))) for c, p, r in checks]
    return (df.select("filing_id", F.explode(F.array_compact(F.array(*items))).alias("x"))
            .select("filing_id", "x.path", "x.rule"))


def _missing_mailing_fields(parties: Column) -> Column:
    def incomplete(p: Column) -> Column:
        a = p["mailing_address"]
        return (is_blank(a["street"]) | is_blank(a["city"]) | is_blank(a["country"]) | is_blank(a["postal_code"])
                | is_blank(a["region"]))
    return F.exists(parties, incomplete)


def validate_incorporations(filings: DataFrame) -> DataFrame:
    """Completing party, incorporators and directors, cooperative rules, mailing fields and effective date."""
    s = "$.filing.incorporationApplication"
    v = F.col(V)
    f = _bodies(filings, "incorporationApplication").where(is_object(v, s)).select(
        F.col("id").alias("filing_id"), "filing_date",
        F.coalesce(get_str(v, f"{s}.nameRequest.legalType"), get_str(v, "$.filing.business.legalType"))
        .alias("legal_type"),
        fp.parties(v, f"{s}.parties").alias("parties"), fp.offices(v, f"{s}.offices").alias("offices"),
        get_str(v, f"{s}.cooperative.rulesFileKey").alias("rules"),
        get_str(v, f"{s}.cooperative.memorandumFileKey").alias("memorandum"),
        get_timestamp(v, "$.filing.header.futureEffectiveDate").alias("future"))
    p = F.col("parties")
    directors = _with_role(p, "Director")
    canadian = F.filter(directors, lambda d: country_code(d["delivery_address"]["country"]) == "CA")
    reg_mailing = F.filter(F.col("offices"), lambda o: (o["office_type"] == "registeredOffice")
                           & (o["address_type"] == "mailing"))
    coop = F.col("legal_type") == "CP"
    base = s.replace("$", "").replace(".", "/")
    checks = [
        (F.size(_with_role(p, "Completing Party")) != 1, f"{base}/parties", "COMPLETING_PARTY_COUNT"),
        (coop & (F.size(_with_role(p, "Incorporator")) > 0), f"{base}/parties", "INCORPORATOR_NOT_ALLOWED"),
        (coop & (F.size(directors) < 3), f"{base}/parties", "DIRECTORS_MIN"),
        (coop & (F.size(directors) > 0) & (F.size(canadian) * 2 <= F.size(directors)), f"{base}/parties",
         "DIRECTORS_RESIDENCY"),
        (coop & ~F.exists(reg_mailing, lambda o: F.upper(F.trim(o["address"]["region"])) == "BC"),
         f"{base}/offices/registeredOffice/mailingAddress", "MAILING_NOT_BC"),
        (coop & F.col("rules").isNull(), f"{base}/cooperative/rulesFileKey", "RULES_MISSING"),
        (coop & F.col("memorandum").isNull(), f"{base}/cooperative/memorandumFileKey", "MEMORANDUM_MISSING"),
        (~coop & (F.size(_with_role(p, "Incorporator")) < 1), f"{base}/parties", "INCORPORATOR_MISSING"),
        (~coop & (F.size(directors) < 1), f"{base}/parties", "DIRECTOR_MISSING"),
        (_missing_mailing_fields(p), f"{base}/parties", "MAILING_FIELD_MISSING"),
        (F.col("future").isNotNull()
         & ((F.col("future") < F.col("filing_date") + F.expr("INTERVAL 2 MINUTES"))
            | (F.col("future") > F.col("filing_date") + F.expr("INTERVAL 10 DAYS"))),
         "/filing/header/futureEffectiveDate", "EFFECTIVE_DATE_RANGE"),
    ]
    return _violations(f, checks)


REGISTRATION_SECTIONS = ("registration", "changeOfRegistration", "conversion")


def validate_registrations(filings: DataFrame, naics: DataFrame) -> DataFrame:
    """Firm registrations and their changes: parties, business type, start date and industry title."""
    v = F.col(V)
    per_section = F.array(*[F.struct(
        F.lit(sec).alias("section"), is_object(v, f"$.filing.{sec}").alias("present"),
        F.coalesce(get_str(v, f"$.filing.{sec}.businessType"), get_str(v, "$.filing.business.legalType")).alias("type"),
        fp.parties(v, f"$.filing.{sec}.parties").alias("parties"),
        get_date(v, f"$.filing.{sec}.startDate").alias("start"),
        get_str(v, f"$.filing.{sec}.business.naics.naicsCode").alias("code"),
        get_str(v, f"$.filing.{sec}.business.naics.naicsDescription").alias("description"))
        for sec in REGISTRATION_SECTIONS])
    f = (_bodies(filings, *REGISTRATION_SECTIONS)
         .select(F.col("id").alias("filing_id"), "filing_date", F.explode(per_section).alias("x"))
         .where("x.present").select("filing_id", "filing_date", "x.*"))
    titles = (naics.where(F.col("level") == 5).select(F.col("code"), F.col("class_title").alias("title"))
              .groupBy("code").agg(F.collect_set(F.upper("title")).alias("titles")))
    f = f.join(F.broadcast(titles), "code", "left")
    p = F.col("parties")
    base = F.concat(F.lit("/filing/"), F.col("section"))
    full = F.col("section") == "registration"
    day = F.to_date("filing_date")
    checks = [
        (full & (F.size(_with_role(p, "Completing Party")) < 1), F.concat(base, F.lit("/parties")),
         "COMPLETING_PARTY_MISSING"),
        (full & ~F.col("type").isin("SP", "GP"), F.concat(base, F.lit("/businessType")), "BUSINESS_TYPE_INVALID"),
        ((F.col("type") == "SP") & (F.size(p) > 0) & (F.size(_with_role(p, "Proprietor")) != 1),
         F.concat(base, F.lit("/parties")), "PROPRIETOR_COUNT"),
        ((F.col("type") == "GP") & (F.size(p) > 0) & (F.size(_with_role(p, "Partner")) < 2),
         F.concat(base, F.lit("/parties")), "PARTNERS_MIN"),
        (full & F.col("start").isNull(), F.concat(base, F.lit("/startDate")), "START_DATE_MISSING"),
        ((F.col("start") < F.add_months(day, -24)) | (F.col("start") > F.date_add(day, 90)),
         F.concat(base, F.lit("/startDate")), "START_DATE_RANGE"),
        (F.col("code").isNotNull() & ~F.coalesce(F.array_contains("titles", F.upper(F.col("description"))), F.lit(False)),
         F.concat(base, F.lit("/business/naics")), "NAICS_TITLE_MISMATCH"),
    ]
    return _violations(f, checks)


def validate_dissolutions(filings: DataFrame, businesses: DataFrame) -> DataFrame:
    """Dissolution type (voluntary; for cooperatives also voluntary liquidation), cooperative statement and affidavit, custodian and its addresses."""
    s = "$.filing.dissolution"
    v = F.col(V)
    b = businesses.select(F.col("id").alias("business_id"), "legal_type")
    f = _bodies(filings, "dissolution").where(is_object(v, s)).select(
        F.col("id").alias("filing_id"), "business_id", get_str(v, f"{s}.dissolutionType").alias("kind"),
        get_str(v, f"{s}.dissolutionStatementType").alias("statement"),
        get_str(v, f"{s}.affidavitFileKey").alias("affidavit"), fp.parties(v, f"{s}.parties").alias("parties")).join(
        b, "business_id", "left")
    firm = F.coalesce(F.col("legal_type").isin("SP", "GP"), F.lit(False))
    coop = F.coalesce(F.col("legal_type") == "CP", F.lit(False))
    restricted = F.coalesce(F.col("legal_type").isin("CP", "BC", "BEN", "CCC", "ULC", "SP", "GP"), F.lit(False))
    custodians = F.filter("parties", lambda x: F.array_contains(x["roles"], "Custodian")
                          | F.array_contains(x["roles"], "Liquidator"))

    def outside(c: Column) -> Column:
        def bad(a: Column) -> Column:
            wrong_country = F.coalesce(country_code(a["country"]) != "CA", F.lit(True))
            wrong_region = F.coalesce(F.upper(F.trim(a["region"])) != "BC", F.lit(True))
            return F.when(coop, wrong_country).otherwise(wrong_country | wrong_region)
        return F.exists(c, lambda x: bad(x["delivery_address"]) | bad(x["mailing_address"]))

    has_both = F.forall(custodians, lambda x: ~is_blank(x["delivery_address"]["street"])
                        & ~is_blank(x["mailing_address"]["street"]))
    checks = [
        (F.col("kind").isNull() | (restricted & (F.col("kind") != "voluntary") & ~(coop & (F.col("kind") == "voluntaryLiquidation"))),
         "/filing/dissolution/dissolutionType", "DISSOLUTION_TYPE_INVALID"),
        (coop & F.col("statement").isNull(), "/filing/dissolution/dissolutionStatementType", "STATEMENT_MISSING"),
        (coop & F.col("affidavit").isNull(), "/filing/dissolution/affidavitFileKey", "AFFIDAVIT_MISSING"),
        (~firm & (F.size(custodians) < 1), "/filing/dissolution/parties", "CUSTODIAN_MISSING"),
        (~firm & (F.size(custodians) > 0) & ~has_both, "/filing/dissolution/parties", "CUSTODIAN_ADDRESS_MISSING"),
        (~firm & outside(custodians), "/filing/dissolution/parties", "CUSTODIAN_ADDRESS_OUTSIDE"),
    ]
    return _violations(f, checks)


def validate_alterations(filings: DataFrame, businesses: DataFrame) -> DataFrame:
    """Alterations must target a benefit company; without a name request the company must already be named.

    Name-request consumability needs name-request state, which the tables do not carry.
    """
    s = "$.filing.alteration"
    v = F.col(V)
    b = businesses.select(F.col("id").alias("business_id"), "legal_type", "legal_name", "identifier")
    f = _bodies(filings, "alteration").where(is_object(v, s)).select(
        F.col("id").alias("filing_id"), "business_id",
        get_str(v, f"{s}.business.legalType").alias("target"), is_object(v, f"{s}.nameRequest").alias("has_nr"),
        get_str(v, f"{s}.nameRequest.legalName").alias("nr_name")).join(b, "business_id", "left")
    numbered = F.col("legal_name").endswith(" B.C. LTD.")
    checks = [
        (F.coalesce(F.col("target") != "BEN", F.lit(True)), "/filing/alteration/business/legalType",
         "TARGET_NOT_BENEFIT_COMPANY"),
        (F.col("has_nr") & is_blank(F.col("nr_name")), "/filing/alteration/nameRequest/legalName", "NR_NAME_MISSING"),
        (~F.col("has_nr") & (~F.coalesce(F.col("legal_type").isin("BC", "BEN", "ULC"), F.lit(False)) | numbered),
         "/filing/alteration/nameRequest", "NAMED_COMPANY_REQUIRED"),
    ]
    return _violations(f, checks)


# Validator output -> body section it checks, for validators whose paths do not name one.
_SECTION_OF = {
    "validate_annual_reports": "annualReport", "validate_corrections": "correction",
    "validate_resolutions": "specialResolution", "validate_required_text": "changeOfName",
    "validate_director_changes": "changeOfDirectors",
}


def validate_filings(filings: DataFrame, businesses: DataFrame, naics: DataFrame) -> DataFrame:
    """Whole-batch validation: malformed bodies first, then the violations of the first failing section."""
    def tagged(name: str, df: DataFrame) -> DataFrame:
        path = F.col("path") if "path" in df.columns else F.lit(None).cast("string")
        from_path = F.regexp_extract(path, r"^/filing/([A-Za-z]+)", 1)
        section = F.lit(_SECTION_OF[name]) if name in _SECTION_OF else from_path
        return df.select("filing_id", section.alias("section"), path.alias("path"), "rule")

    parts = [
        tagged("validate_annual_reports", quality.validate_annual_reports(filings, businesses)),
        tagged("validate_offices", quality.validate_offices(filings, businesses)),
        tagged("validate_director_changes", quality.validate_director_changes(filings, businesses)),
        tagged("validate_share_structures", quality.validate_share_structures(filings)),
        tagged("validate_resolutions", quality.validate_resolutions(filings, businesses)),
        tagged("validate_corrections", quality.validate_corrections(filings)),
        tagged("validate_orders", quality.validate_orders(filings)),
        tagged("validate_required_text", quality.validate_required_text(filings)),
        tagged("validate_incorporations", validate_incorporations(filings)),
        tagged("validate_registrations", validate_registrations(filings, naics)),
        tagged("validate_dissolutions", validate_dissolutions(filings, businesses)),
        tagged("validate_alterations", validate_alterations(filings, businesses)),
    ]
    found = parts[0]
    for p in parts[1:]:
        found = found.unionByName(p)
    order = explode_legal_filings(filings).select("filing_id", "section", "position")
    ranked = found.join(order, ["filing_id", "section"], "left").withColumn(
        "position", F.coalesce("position", F.lit(1 << 20)))
    # A window over each filing's few violations, not a join with their minimum: that would run every validator twice.
    first = F.min("position").over(Window.partitionBy("filing_id"))
    chosen = ranked.where(F.col("filing_id").isNotNull()).withColumn("first", first).where(
        F.col("position") == F.col("first")).select("filing_id", "section", "path", "rule")
    malformed = filings.where(F.col("filing_json").isNotNull() & parse_body("filing_json").isNull()).select(
        F.col("id").alias("filing_id"), F.lit(None).cast("string").alias("section"), F.lit("/filing").alias("path"),
        F.lit("BODY_INVALID").alias("rule"))
    return chosen.unionByName(malformed).distinct()


def compliance_warnings(businesses: DataFrame, filings: DataFrame, address_versions: DataFrame,
                        party_role_versions: DataFrame, parties: DataFrame) -> DataFrame:
    """Firm compliance warnings: business office and addresses, proprietors or partners, party names and
    identifiers, completing party of the latest registration or conversion, and address fields."""
    firms = businesses.where(F.col("legal_type").isin("SP", "GP")).select(F.col("id").alias("business_id"),
                                                                         "legal_type")
    office = (current(address_versions).where(F.col("office_type") == "businessOffice")
              .groupBy("business_id").agg(F.collect_set("address_type").alias("types")))
    addrs = (current(address_versions).where(F.col("office_type") == "businessOffice")
             .select("business_id", F.explode(F.array_compact(F.array(
                 F.when(is_blank(F.col("street")), F.lit("ADDRESS_STREET_MISSING")),
                 F.when(is_blank(F.col("city")), F.lit("ADDRESS_CITY_MISSING")),
                 F.when(is_blank(F.col("country")), F.lit("ADDRESS_COUNTRY_MISSING")),
                 F.when(is_blank(F.col("postal_code")), F.lit("ADDRESS_POSTAL_CODE_MISSING")),
                 F.when(is_blank(F.col("region")), F.lit("ADDRESS_REGION_MISSING"))))).alias("warning"))
             .join(firms.select("business_id"), "business_id", "left_semi"))
    roles = current(party_role_versions).where(F.col("business_id").isNotNull())
    counts = roles.groupBy("business_id").agg(F.count_if(F.col("role") == "proprietor").alias("proprietors"),
                                              F.count_if(F.col("role") == "partner").alias("partners"))
    p = parties.select(F.col("id").alias("party_id"), "party_type", "first_name", "last_name", "organization_name",
                       "identifier")
    person_bad = (F.col("party_type") == "person") & (is_blank(F.col("first_name")) | is_blank(F.col("last_name")))
    org_bad = (F.col("party_type") == "organization") & is_blank(F.col("organization_name"))
    party_warn = (roles.where(F.col("role").isin("proprietor", "partner")).join(p, "party_id")
                  .join(firms.select("business_id"), "business_id", "left_semi")
                  .select("business_id", F.explode(F.array_compact(F.array(
                      F.when(person_bad | org_bad, F.lit("PARTY_NAME_MISSING")),
                      F.when((F.col("party_type") == "organization") & is_blank(F.col("identifier")),
                             F.lit("PARTY_IDENTIFIER_MISSING"))))).alias("warning")))
    founding = (filings.where((F.col("status") == "COMPLETED") & F.col("filing_type").isin("registration", "conversion"))
                .groupBy("business_id").agg(F.max(F.struct(
                    F.when(F.col("filing_type") == "conversion", 1).otherwise(0).alias("is_conversion"),
                    "effective_date", "id")).alias("f"))
                .select("business_id", F.col("f.id").alias("filing_id")))
    completing = (party_role_versions.where(F.col("role") == "completing_party")
                  .select("filing_id").distinct().withColumn("has_completing", F.lit(True)))
    base = (firms.join(office, "business_id", "left").join(counts, "business_id", "left")
            .join(founding, "business_id", "left").join(completing, "filing_id", "left"))
    types = F.coalesce(F.col("types"), F.array().cast("array<string>"))
    firm_warn = base.select("business_id", F.explode(F.array_compact(F.array(
        F.when(F.col("types").isNull(), F.lit("NO_BUSINESS_OFFICE")),
        F.when(F.col("types").isNotNull() & ~F.array_contains(types, "mailing"), F.lit("NO_MAILING_ADDRESS")),
        F.when(F.col("types").isNotNull() & ~F.array_contains(types, "delivery"), F.lit("NO_DELIVERY_ADDRESS")),
        F.when((F.col("legal_type") == "SP") & (F.coalesce("proprietors", F.lit(0)) < 1), F.lit("NO_PROPRIETOR")),
        F.when((F.col("legal_type") == "GP") & (F.coalesce("partners", F.lit(0)) < 2), F.lit("NOT_ENOUGH_PARTNERS")),
        F.when(F.col("has_completing").isNull(), F.lit("NO_COMPLETING_PARTY"))))).alias("warning"))
    return firm_warn.unionByName(addrs).unionByName(party_warn).groupBy("business_id", "warning").agg(
        F.count("*").alias("occurrences"))


def run_validate_incorporations(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_incorporations(Tables(spark, data_dir).filings)


def run_validate_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return validate_registrations(t.filings, t.naics_structures)


def run_validate_dissolutions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return validate_dissolutions(t.filings, t.businesses)


def run_validate_alterations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return validate_alterations(t.filings, t.businesses)


def run_validate_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return validate_filings(t.filings, t.businesses, t.naics_structures)


def run_compliance_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return compliance_warnings(t.businesses, t.filings, t.address_versions, t.party_role_versions, t.parties)
