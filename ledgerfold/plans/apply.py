"""Applying completed filings to the registry: the change rows each filing produces.

Every function reads completed filings (ledger order is effective date, then
filing id), parses each body once and emits the rows the filing writes.
Lists inside a body are mapped with ``transform``; only comparisons with
stored state (current parties, directors, addresses) join, on the business
key, against tables that hold one business's current rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.functions import filing_parts as fp
from ledgerfold.functions.json_body import (
    get_array, get_bool, get_date, get_int, get_object, get_str, is_nonempty_object, is_object, may_have_keys,
    parse_body,
)
from ledgerfold.functions.names import party_name_key
from ledgerfold.operators.intervals import nearest
from ledgerfold.operators.numbering import sequence_number
from ledgerfold.operators.versions import DELETE, current, txn_levels, visible_at
from ledgerfold.session import ensure_checkpoint_dir
from ledgerfold.sources.tables import Tables

V = "__body"


def completed_bodies(filings: DataFrame, *sections: str) -> DataFrame:
    """Completed filings with a parsed body, optionally only those carrying one of ``sections``."""
    f = filings.where(F.col("status") == "COMPLETED")
    if sections:
        f = f.where(may_have_keys("filing_json", *sections))
    f = f.withColumn(V, parse_body("filing_json")).where(F.col(V).isNotNull())
    if sections:
        cond = None
        for s in sections:
            c = is_object(F.col(V), f"$.filing.{s}")
            cond = c if cond is None else cond | c
        f = f.where(cond)
    return f


def numbered_name(identifier: Column) -> Column:
    """The name a company gets without a requested name: its digits followed by ' B.C. LTD.'."""
    return F.concat(identifier.substr(F.lit(3), F.length(identifier)), F.lit(" B.C. LTD."))


def apply_incorporations(filings: DataFrame) -> DataFrame:
    """The new business each completed incorporation (not its corrections) creates, with its offices, parties,
    share classes, name translations and cooperative documents."""
    s = "$.filing.incorporationApplication"
    f = completed_bodies(filings.where("filing_type != 'correction'"), "incorporationApplication")
    identifier = get_str(F.col(V), "$.filing.business.identifier")
    docs = F.array_compact(F.array(
        F.when(get_str(F.col(V), f"{s}.cooperative.rulesFileKey").isNotNull(), F.lit("coop_rules")),
        F.when(get_str(F.col(V), f"{s}.cooperative.memorandumFileKey").isNotNull(), F.lit("coop_memorandum"))))
    return f.select(
        F.col("id").alias("filing_id"), "business_id", identifier.alias("identifier"),
        F.coalesce(get_str(F.col(V), f"{s}.nameRequest.legalType"), get_str(F.col(V), "$.filing.business.legalType"))
        .alias("legal_type"),
        F.coalesce(get_str(F.col(V), f"{s}.nameRequest.legalName"), numbered_name(identifier)).alias("legal_name"),
        F.col("effective_date").alias("founding_date"), F.lit("ACTIVE").alias("state"),
        fp.offices(F.col(V), f"{s}.offices").alias("offices"), fp.parties(F.col(V), f"{s}.parties").alias("parties"),
        fp.share_classes(F.col(V), f"{s}.shareStructure.shareClasses").alias("share_classes"),
        F.transform(fp.name_translations(F.col(V), f"{s}.nameTranslations"), lambda x: x["name"]).alias("translations"),
        docs.alias("documents"))


def apply_registrations(filings: DataFrame, naics: DataFrame) -> DataFrame:
    """The firm each completed registration (not its corrections) creates, founded on its start date, with its industry class."""
    s = "$.filing.registration"
    f = completed_bodies(filings.where("filing_type != 'correction'"), "registration")
    classes = (naics.where(F.col("level") == 5).groupBy("code")
               .agg(F.min_by("naics_key", F.struct("year", "version")).alias("naics_key")))
    out = f.select(
        F.col("id").alias("filing_id"), "business_id", get_str(F.col(V), "$.filing.business.identifier").alias("identifier"),
        F.coalesce(get_str(F.col(V), f"{s}.businessType"), get_str(F.col(V), "$.filing.business.legalType")).alias("legal_type"),
        F.coalesce(get_str(F.col(V), f"{s}.nameRequest.legalName"), get_str(F.col(V), "$.filing.business.legalName"))
        .alias("legal_name"),
        get_date(F.col(V), f"{s}.startDate").cast("timestamp").alias("founding_date"), F.lit("ACTIVE").alias("state"),
        get_str(F.col(V), f"{s}.business.naics.naicsCode").alias("naics_code"),
        get_str(F.col(V), f"{s}.business.naics.naicsDescription").alias("naics_description"),
        fp.offices(F.col(V), f"{s}.offices").alias("offices"), fp.parties(F.col(V), f"{s}.parties").alias("parties"))
    # The classification is a fixed reference list, so it is broadcast.
    return out.join(F.broadcast(classes.withColumnRenamed("code", "naics_code")), "naics_code", "left").select(
        "filing_id", "business_id", "identifier", "legal_type", "legal_name", "founding_date", "state", "naics_code",
        "naics_key", "naics_description", "offices", "parties")


def apply_address_changes(filings: DataFrame, address_versions: DataFrame) -> DataFrame:
    """Office addresses after the latest completed address change per (business, office, address type)."""
    f = completed_bodies(filings, "changeOfAddress")
    changes = f.select("business_id", "id", "effective_date",
                       F.explode(fp.offices(F.col(V), "$.filing.changeOfAddress.offices")).alias("o"))
    latest = changes.groupBy("business_id", F.col("o.office_type").alias("office_type"),
                             F.col("o.address_type").alias("address_type")).agg(
        F.max(F.struct("effective_date", "id", F.col("o.address").alias("a"))).alias("last"))
    stamps = f.groupBy("business_id").agg(F.max("effective_date").alias("last_coa_date"))
    stored = (current(address_versions).where(F.col("office_type").isNotNull())
              .groupBy("business_id", "office_type", "address_type")
              .agg(F.max_by(F.struct("street", "city", "region", "country", "postal_code"), "id").alias("s")))
    a = F.col("last.a")
    same = (a["street"].eqNullSafe(F.col("s.street")) & a["city"].eqNullSafe(F.col("s.city"))
            & a["region"].eqNullSafe(F.col("s.region")) & a["country"].eqNullSafe(F.col("s.country"))
            & a["postal_code"].eqNullSafe(F.col("s.postal_code")))
    return (latest.join(stamps, "business_id").join(stored, ["business_id", "office_type", "address_type"], "left")
            .select("business_id", "office_type", "address_type", a["street"].alias("street"),
                    a["city"].alias("city"), a["region"].alias("region"), a["country"].alias("country"),
                    a["postal_code"].alias("postal_code"), F.col("last.id").alias("filing_id"), "last_coa_date",
                    (~same).alias("changed")))


ACTION_CODES = {"appointed": "APPOINT", "ceased": "CEASE", "nameChanged": "RENAME", "addressChanged": "READDRESS"}


def members_before(rosters: DataFrame, listed: DataFrame, joined: DataFrame) -> DataFrame:
    """Who belonged to a business just before each of its rosters: (filing_id, business_id, member).

    A roster names everyone who belongs from then on. So the members before one
    are those ``listed`` (filing_id, member) by the roster before it and those who
    ``joined`` (business_id, member, joined_at, left_at) in between and had not left.
    Rosters (filing_id, business_id, effective_date) are numbered in ledger order;
    each membership meets only the next roster, never all of its business.
    """
    events = rosters.select("business_id", F.col("effective_date").alias("at"), "filing_id",
                            F.lit(None).cast("string").alias("member"), F.lit(None).cast("timestamp").alias("left_at")) \
        .unionByName(joined.select("business_id", F.col("joined_at").alias("at"), F.lit(None).cast("bigint").alias("filing_id"),
                                   F.col("member").cast("string"), "left_at"))
    is_roster = F.col("filing_id").isNotNull()
    # At equal times the roster comes first: whoever joins by a filing belongs after it.
    day = F.coalesce(F.unix_date(F.to_date("at")), F.lit(-(1 << 30)))
    numbered = sequence_number(events, ["business_id"], day, [F.col("at"), (~is_roster), F.col("filing_id")], "n", is_roster)
    order = numbered.where(is_roster).select("business_id", "n", "filing_id", F.col("at").alias("roster_at"))
    from_lists = order.join(listed.select("filing_id", F.col("member").cast("string")), "filing_id").select(
        "business_id", (F.col("n") + 1).alias("n"), "member", F.lit(None).cast("timestamp").alias("left_at"))
    present = from_lists.unionByName(numbered.where(~is_roster).select("business_id", "n", "member", "left_at"))
    return (present.join(order, ["business_id", "n"])
            .where(F.col("left_at").isNull() | (F.col("left_at") >= F.col("roster_at")))
            .select("filing_id", "business_id", "member").distinct())


def apply_director_changes(filings: DataFrame, party_role_versions: DataFrame, parties: DataFrame) -> DataFrame:
    """Director actions of completed director changes, matched to existing parties by name.

    Most filings state an action for each director. Legacy filings that state
    none list the full roster: listed directors in office just before it are
    kept (or ceased, with a cessation date), others are appointed, and directors
    in office whom the roster leaves out are ceased.
    """
    f = completed_bodies(filings, "changeOfDirectors")
    directors = F.coalesce(get_array(F.col(V), "$.filing.changeOfDirectors.directors"), F.array().cast("array<variant>"))

    def stated(d: Column) -> Column:
        return F.transform(F.coalesce(get_array(d, "$.actions"), F.array().cast("array<variant>")),
                           lambda a: F.try_variant_get(a, "$", "string"))

    def name_key(d: Column) -> Column:
        return party_name_key(*[F.coalesce(get_str(d, f"$.officer.prev{n}"), get_str(d, f"$.officer.{n[0].lower()}{n[1:]}"))
                                for n in ("FirstName", "MiddleInitial", "LastName")], get_str(d, "$.officer.organizationName"))

    read = f.select(
        F.col("id").alias("filing_id"), "business_id", "effective_date",
        F.coalesce(get_str(F.col(V), "$.filing.header.source") == "LEGACY", F.lit(False)).alias("legacy"),
        F.transform(directors, lambda d: F.struct(
            name_key(d).alias("name_key"), stated(d).alias("actions"),
            get_str(d, "$.cessationDate").isNotNull().alias("leaves"))).alias("directors"))
    is_roster = F.col("legacy") & (F.size("directors") > 0) & F.forall("directors", lambda d: F.size(d["actions"]) == 0)
    elements = read.withColumn("is_roster", is_roster).select(
        "filing_id", "business_id", "is_roster", F.posexplode("directors").alias("position", "d")).select(
        "filing_id", "business_id", "is_roster", "position", "d.*")

    p = parties.select(F.col("id").alias("party_id"),
                       party_name_key(F.col("first_name"), F.col("middle_initial"), F.col("last_name"),
                                      F.col("organization_name")).alias("name_key"))
    roles = (current(party_role_versions).where((F.col("role") == "director") & F.col("business_id").isNotNull())
             .select("business_id", "party_id", F.col("id").alias("role_id"), "appointment_date", "cessation_date")
             .join(p, "party_id"))
    code = F.create_map(*[x for k, val in ACTION_CODES.items() for x in (F.lit(k), F.lit(val))])
    native = elements.where(~F.col("is_roster")).select(
        "filing_id", "business_id", "position", "name_key",
        F.explode(F.transform("actions", lambda a: F.coalesce(F.try_element_at(code, a), F.upper(a)))).alias("action"))

    rosters = read.where(is_roster).select("filing_id", "business_id", "effective_date")
    named = elements.where(F.col("is_roster"))
    before = members_before(
        rosters, named.where(~F.col("leaves")).select("filing_id", F.col("name_key").alias("member")),
        roles.select("business_id", F.col("name_key").alias("member"), F.col("appointment_date").alias("joined_at"),
                     F.col("cessation_date").alias("left_at"))
        .join(rosters.select("business_id").distinct(), "business_id", "left_semi")
    ).select("filing_id", "business_id", F.col("member").alias("name_key"))
    listed = named.join(before.select("filing_id", "name_key", F.lit(True).alias("known")), ["filing_id", "name_key"], "left") \
        .select("filing_id", "business_id", "position", "name_key",
                F.when(F.col("known").isNull(), "APPOINT").when(F.col("leaves"), "CEASE").otherwise("KEEP").alias("action"))
    left_out = before.join(named, ["filing_id", "name_key"], "left_anti").select(
        "filing_id", "business_id", F.lit(None).cast("int").alias("position"), "name_key", F.lit("CEASE").alias("action"))
    by_key = roles.groupBy("business_id", "name_key").agg(F.min_by("party_id", "role_id").alias("party_id"))
    return native.unionByName(listed).unionByName(left_out).join(by_key, ["business_id", "name_key"], "left").select(
        "filing_id", "business_id", "position", "party_id", "name_key", "action")


def apply_alterations(filings: DataFrame, business_versions: DataFrame, levels: int | None = None) -> DataFrame:
    """New legal type and name of completed alterations and name changes, with from/to values."""
    f = completed_bodies(filings, "alteration", "changeOfName").where(F.col("transaction_id").isNotNull())
    identifier = get_str(F.col(V), "$.filing.business.identifier")
    has_nr = is_object(F.col(V), "$.filing.alteration.nameRequest")
    to_name = F.coalesce(get_str(F.col(V), "$.filing.changeOfName.legalName"),
                         F.when(has_nr, F.coalesce(get_str(F.col(V), "$.filing.alteration.nameRequest.legalName"),
                                                   numbered_name(identifier))))
    probes = f.select(F.col("id").alias("filing_id"), "business_id", F.col("transaction_id").alias("T"),
                      get_str(F.col(V), "$.filing.alteration.business.legalType").alias("to_legal_type"),
                      to_name.alias("to_legal_name"),
                      is_object(F.col(V), "$.filing.alteration.shareStructure").alias("replaces_shares"),
                      F.size(F.coalesce(get_array(F.col(V), "$.filing.alteration.nameTranslations"),
                                        F.array().cast("array<variant>"))).alias("translation_count"))
    versions = (business_versions.where(F.col("operation_type") != DELETE)
                .select(F.col("id").alias("business_id"), "transaction_id", "legal_type", "legal_name"))
    levels = levels or txn_levels((filings, "transaction_id"), (business_versions, "transaction_id"))
    before = nearest(probes, versions, ["business_id"], ["filing_id"], "T", "transaction_id",
                     F.struct("transaction_id", "legal_type", "legal_name"), levels, direction="before", out="b")
    return before.select("filing_id", "business_id", F.col("b.legal_type").alias("from_legal_type"),
                         F.coalesce("to_legal_type", "b.legal_type").alias("to_legal_type"),
                         F.col("b.legal_name").alias("from_legal_name"),
                         F.coalesce("to_legal_name", "b.legal_name").alias("to_legal_name"),
                         "replaces_shares", "translation_count")


def apply_registration_changes(filings: DataFrame, party_role_versions: DataFrame) -> DataFrame:
    """Changes of registration: name, industry code, business office and parties.

    Parties listed with the id of one of the firm's parties update that party,
    others are created, and parties who belonged to the firm just before the
    filing and whom its list omits are ceased. A filing without a list ceases nobody.
    """
    s = "$.filing.changeOfRegistration"
    ensure_checkpoint_dir(filings.sparkSession)
    f = completed_bodies(filings, "changeOfRegistration")
    base = f.select(F.col("id").alias("filing_id"), "business_id", "effective_date",
                    get_str(F.col(V), f"{s}.nameRequest.legalName").alias("new_name"),
                    get_str(F.col(V), f"{s}.business.naics.naicsCode").alias("naics_code"),
                    F.size(fp.offices(F.col(V), f"{s}.offices")).alias("n_addresses"),
                    fp.parties(F.col(V), f"{s}.parties").alias("parties")).checkpoint()  # read several times; the bodies are parsed once
    scalar = base.select("filing_id", "business_id", F.explode(F.array_compact(F.array(
        F.when(F.col("new_name").isNotNull(), F.struct(F.lit("NAME").alias("change"), F.col("new_name").alias("detail"))),
        F.when(F.col("naics_code").isNotNull(), F.struct(F.lit("NAICS").alias("change"),
                                                         F.col("naics_code").alias("detail"))),
        F.when(F.col("n_addresses") > 0, F.struct(F.lit("ADDRESS").alias("change"),
                                                  F.col("n_addresses").cast("string").alias("detail")))))).alias("c"))
    scalar = scalar.select("filing_id", "business_id", F.lit(None).cast("bigint").alias("party_id"), "c.change", "c.detail")
    listed = base.select("filing_id", "business_id", F.explode("parties").alias("p"))
    roles = current(party_role_versions).where(F.col("business_id").isNotNull() & (F.col("role") != "completing_party"))
    known = roles.select("business_id", F.col("party_id").alias("officer_id"), F.lit(True).alias("known")).distinct()
    party_rows = (listed.select("filing_id", "business_id", F.col("p.officer_id").alias("officer_id"),
                                F.col("p.name_key").alias("detail"))
                  .join(known, ["business_id", "officer_id"], "left")
                  .select("filing_id", "business_id", F.col("officer_id").alias("party_id"),
                          F.when(F.col("known"), "PARTY_UPDATE").otherwise("PARTY_CREATE").alias("change"), "detail"))
    named = listed.where(F.col("p.officer_id").isNotNull()).select("filing_id", "business_id", F.col("p.officer_id").alias("party_id"))
    # Completing parties only submit a filing; they never belong to the firm.
    members = named.join(known.select("business_id", F.col("officer_id").alias("party_id")), ["business_id", "party_id"], "left_semi")
    rosters = base.where(F.size("parties") > 0).select("filing_id", "business_id", "effective_date")
    joined = roles.join(rosters.select("business_id").distinct(), "business_id", "left_semi").select(
        "business_id", F.col("party_id").alias("member"), F.col("appointment_date").alias("joined_at"),
        F.col("cessation_date").alias("left_at"))
    before = members_before(rosters, members.select("filing_id", F.col("party_id").alias("member")), joined)
    ceased = (before.select("filing_id", "business_id", F.col("member").cast("bigint").alias("party_id"))
              .join(named, ["filing_id", "party_id"], "left_anti")
              .select("filing_id", "business_id", "party_id", F.lit("PARTY_CEASE").alias("change"),
                      F.lit(None).cast("string").alias("detail")))
    return scalar.unionByName(party_rows).unionByName(ceased)


def apply_conversions(filings: DataFrame, businesses: DataFrame) -> DataFrame:
    """Conversions refresh a business under its existing identifier; transitions set restrictions
    and replace offices, parties and share structure."""
    f = completed_bodies(filings, "conversion", "transition")
    kind = F.when(is_object(F.col(V), "$.filing.conversion"), "conversion").otherwise("transition")
    conv, tran = "$.filing.conversion", "$.filing.transition"
    b = businesses.select(F.col("id").alias("business_id"), F.col("legal_type").alias("current_type"))
    return f.join(b, "business_id", "left").select(
        F.col("id").alias("filing_id"), "business_id", kind.alias("kind"),
        F.coalesce(get_str(F.col(V), f"{conv}.businessType"), get_str(F.col(V), f"{tran}.nameRequest.legalType"),
                   F.col("current_type")).alias("legal_type"),
        get_str(F.col(V), f"{conv}.business.naics.naicsCode").alias("naics_code"),
        F.when(kind == "conversion", F.size(fp.offices(F.col(V), f"{conv}.offices")))
        .otherwise(F.size(fp.offices(F.col(V), f"{tran}.offices"))).alias("office_addresses"),
        F.when(kind == "conversion", F.size(fp.parties(F.col(V), f"{conv}.parties")))
        .otherwise(F.size(fp.parties(F.col(V), f"{tran}.parties"))).alias("parties"),
        F.size(fp.share_classes(F.col(V), f"{tran}.shareStructure.shareClasses")).alias("share_classes"),
        F.when(kind == "transition", F.coalesce(get_bool(F.col(V), f"{tran}.hasProvisions"), F.lit(True)))
        .alias("restriction_ind"))


STRUCTURE_SECTIONS = ("incorporationApplication", "conversion", "transition", "alteration", "changeOfRegistration",
                      "registration")


def replace_structures(filings: DataFrame, levels: int | None = None) -> DataFrame:
    """Each non-empty set of offices, parties or share classes in a completed filing replaces the
    previous set of that business; the set holds until the next replacement's transaction."""
    f = completed_bodies(filings).where(F.col("transaction_id").isNotNull())
    items = []
    for sec in STRUCTURE_SECTIONS:
        p = f"$.filing.{sec}"
        non_completing = F.filter(
            F.coalesce(get_array(F.col(V), f"{p}.parties"), F.array().cast("array<variant>")),
            lambda x: ~F.coalesce(F.array_contains(F.transform(
                F.coalesce(get_array(x, "$.roles"), F.array().cast("array<variant>")),
                lambda r: F.try_variant_get(r, "$.roleType", "string")), "Completing Party"), F.lit(False)))
        items += [
            F.struct(F.lit("offices").alias("structure"),
                     F.coalesce(F.size(get_object(F.col(V), f"{p}.offices")), F.lit(0)).alias("n")),
            F.struct(F.lit("parties").alias("structure"), F.size(non_completing).alias("n")),
            F.struct(F.lit("share_classes").alias("structure"),
                     F.coalesce(F.size(get_array(F.col(V), f"{p}.shareStructure.shareClasses")), F.lit(0)).alias("n")),
        ]
    # One pass over the parsed bodies: every section's structures in one array, exploded once.
    sets = (f.select(F.col("id").alias("filing_id"), "business_id", "transaction_id",
                     F.explode(F.array(*items)).alias("x"))
            .where(F.col("x.n") > 0)
            .select("filing_id", "business_id", "transaction_id", "x.structure", F.col("x.n").alias("item_count")))
    sets = sets.groupBy("filing_id", "business_id", "transaction_id", "structure").agg(
        F.max("item_count").alias("item_count"))
    levels = levels or txn_levels((filings, "transaction_id"))
    nxt = nearest(sets, sets.select("business_id", "structure", F.col("transaction_id").alias("next_txn")),
                  ["business_id", "structure"], ["filing_id", "structure"], "transaction_id", "next_txn",
                  F.struct("next_txn"), levels, direction="after", out="n")
    return nxt.select("filing_id", "business_id", "structure", "item_count", "transaction_id",
                      F.col("n.next_txn").alias("end_transaction_id"))


ALIAS_SECTIONS = ("incorporationApplication", "transition", "alteration", "correction")


def merge_aliases(filings: DataFrame) -> DataFrame:
    """Current name translations of each business: the latest filing listing translations defines the set;
    listed ids are renamed, the rest added upper-cased, unlisted names dropped."""
    f = completed_bodies(filings)
    per_section = F.array(*[F.struct(F.lit(i).alias("k"),
                                     get_array(F.col(V), f"$.filing.{sec}.nameTranslations").isNotNull().alias("listed"),
                                     fp.name_translations(F.col(V), f"$.filing.{sec}.nameTranslations").alias("names"))
                            for i, sec in enumerate(ALIAS_SECTIONS)])
    lists = (f.select("business_id", F.col("id").alias("filing_id"), "effective_date",
                      F.explode(per_section).alias("x"))
             .where(F.col("x.listed")).select("business_id", "filing_id", "effective_date", F.col("x.names").alias("names")))
    latest = lists.groupBy("business_id").agg(F.max(F.struct("effective_date", "filing_id", "names")).alias("l"))
    return latest.select("business_id", F.col("l.filing_id").alias("filing_id"), F.explode("l.names").alias("n")) \
        .select("business_id", "filing_id", F.col("n.id").alias("alias_id"), F.col("n.name").alias("alias"),
                F.when(F.col("n.id").isNotNull(), "RENAMED").otherwise("ADDED").alias("action"))


def apply_annotations(filings: DataFrame) -> DataFrame:
    """Correction links, resolutions with signatory, and order columns written by completed filings."""
    f = completed_bodies(filings)
    corr = f.where(is_object(F.col(V), "$.filing.correction")).select(
        F.col("id").alias("filing_id"), "business_id", F.lit("correction").alias("kind"),
        get_int(F.col(V), "$.filing.correction.correctedFilingId").alias("target_filing_id"),
        F.when(is_object(F.col(V), "$.filing.incorporationApplication"), "COMPLETED").otherwise("PENDING_CORRECTION")
        .alias("new_status"),
        get_str(F.col(V), "$.filing.correction.comment").alias("text"),
        F.lit(None).cast("date").alias("resolution_date"), F.lit(None).cast("date").alias("signing_date"),
        F.lit(None).cast("string").alias("signatory"), F.lit(None).cast("string").alias("file_number"),
        F.lit(None).cast("timestamp").alias("order_date"), F.lit(None).cast("string").alias("effect_of_order"))
    sr = "$.filing.specialResolution"
    res = f.where(is_object(F.col(V), sr)).select(
        F.col("id").alias("filing_id"), "business_id", F.lit("resolution").alias("kind"),
        F.lit(None).cast("bigint").alias("target_filing_id"), F.lit(None).cast("string").alias("new_status"),
        get_str(F.col(V), f"{sr}.resolution").alias("text"), get_date(F.col(V), f"{sr}.resolutionDate").alias("resolution_date"),
        get_date(F.col(V), f"{sr}.signingDate").alias("signing_date"),
        F.concat_ws(" ", get_str(F.col(V), f"{sr}.signatory.givenName"), get_str(F.col(V), f"{sr}.signatory.familyName"))
        .alias("signatory"),
        F.lit(None).cast("string").alias("file_number"), F.lit(None).cast("timestamp").alias("order_date"),
        F.lit(None).cast("string").alias("effect_of_order"))
    out = corr.unionByName(res)
    for sec in ("courtOrder", "registrarsOrder", "registrarsNotation"):
        p = f"$.filing.{sec}"
        out = out.unionByName(f.where(is_object(F.col(V), p)).select(
            F.col("id").alias("filing_id"), "business_id", F.lit(sec).alias("kind"),
            F.lit(None).cast("bigint").alias("target_filing_id"), F.lit(None).cast("string").alias("new_status"),
            get_str(F.col(V), f"{p}.orderDetails").alias("text"), F.lit(None).cast("date").alias("resolution_date"),
            F.lit(None).cast("date").alias("signing_date"), F.lit(None).cast("string").alias("signatory"),
            get_str(F.col(V), f"{p}.fileNumber").alias("file_number"),
            get_str(F.col(V), f"{p}.orderDate").try_cast("timestamp").alias("order_date"),
            get_str(F.col(V), f"{p}.effectOfOrder").alias("effect_of_order")))
    return out


def filing_comments(filings: DataFrame) -> DataFrame:
    """The two comments each completed correction adds: one on the correction, one on the corrected filing."""
    a = apply_annotations(filings).where(F.col("kind") == "correction")
    submitters = filings.select(F.col("id").alias("filing_id"), "submitter_id", "effective_date")
    base = a.join(submitters, "filing_id")
    on_correction = base.select(F.col("filing_id").alias("comment_filing_id"), "business_id", "submitter_id",
                                F.col("effective_date").alias("timestamp"),
                                F.concat(F.lit("Correction: "), F.coalesce("text", F.lit(""))).alias("comment"))
    on_original = base.where(F.col("target_filing_id").isNotNull()).select(
        F.col("target_filing_id").alias("comment_filing_id"), "business_id", "submitter_id",
        F.col("effective_date").alias("timestamp"),
        F.concat(F.lit("This filing was corrected on "), F.date_format("effective_date", "yyyy-MM-dd"), F.lit(".\n"),
                 F.coalesce("text", F.lit(""))).alias("comment"))
    return on_correction.unionByName(on_original)


def run_apply_incorporations(spark: SparkSession, data_dir: str) -> DataFrame:
    return apply_incorporations(Tables(spark, data_dir).filings)


def run_apply_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return apply_registrations(t.filings, t.naics_structures)


def run_apply_address_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return apply_address_changes(t.filings, t.address_versions)


def run_apply_director_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return apply_director_changes(t.filings, t.party_role_versions, t.parties)


def run_apply_alterations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return apply_alterations(t.filings, t.business_versions)


def run_apply_registration_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return apply_registration_changes(t.filings, t.party_role_versions)


def run_apply_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return apply_conversions(t.filings, t.businesses)


def run_replace_structures(spark: SparkSession, data_dir: str) -> DataFrame:
    return replace_structures(Tables(spark, data_dir).filings)


def run_merge_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_aliases(Tables(spark, data_dir).filings)


def run_apply_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    return apply_annotations(Tables(spark, data_dir).filings)
