"""Business-level views: profiles, dossiers, to-do lists, tax-authority requests, registration changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerfold import DEFAULT_AS_OF
from ledgerfold.functions import filing_parts as fp
from ledgerfold.functions.calendar import local_date
from ledgerfold.functions.json_body import may_have_keys, parse_body
from ledgerfold.functions.names import user_display_name
from ledgerfold.operators.predecessors import latest_with_lower_key
from ledgerfold.operators.versions import current, txn_levels, visible_at
from ledgerfold.plans.apply import merge_aliases
from ledgerfold.plans.checks import compliance_warnings
from ledgerfold.plans.deadlines import ar_obligations, ar_windows, good_standing
from ledgerfold.plans.filings import latest_filings, previous_completed_filing
from ledgerfold.plans.structures import SUBMITTERS
from ledgerfold.plans.temporal import name_changes, offices_as_of, txn_probes
from ledgerfold.session import ensure_checkpoint_dir
from ledgerfold.sources.tables import Tables

UNFINISHED = ("DRAFT", "PENDING", "PENDING_CORRECTION", "ERROR")


def business_profiles(businesses: DataFrame, filings: DataFrame, users: DataFrame, address_versions: DataFrame,
                      party_role_versions: DataFrame, parties: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Profile per business with report window, good standing, warning count, local change dates and the
    submitter and date of its latest filing."""
    warnings = compliance_warnings(businesses, filings, address_versions, party_role_versions, parties) \
        .groupBy("business_id").agg(F.sum("occurrences").alias("warnings"))
    latest = latest_filings(filings).select("business_id", F.col("filing_id").alias("latest_filing_id"),
                                            F.col("filing_date").alias("latest_filing_date"))
    submitters = filings.select(F.col("id").alias("latest_filing_id"), "submitter_id").join(
        users.select(F.col("id").alias("submitter_id"),
                     user_display_name(F.col("username"), F.col("firstname"), F.col("lastname")).alias("submitter")),
        "submitter_id", "left").drop("submitter_id")
    b = businesses.select(F.col("id").alias("business_id"), "identifier", "legal_name", "legal_type", "state",
                          local_date(F.col("last_coa_date")).alias("last_coa_local_date"),
                          local_date(F.col("last_cod_date")).alias("last_cod_local_date"))
    return (b.join(ar_windows(businesses, as_of), "business_id").join(good_standing(businesses, as_of), "business_id")
            .join(warnings, "business_id", "left").join(latest, "business_id", "left")
            .join(submitters, "latest_filing_id", "left")
            .withColumn("warnings", F.coalesce("warnings", F.lit(0)).cast("bigint")))


def business_summaries(businesses: DataFrame, business_versions: DataFrame, filings: DataFrame,
                       address_versions: DataFrame, party_role_versions: DataFrame, parties: DataFrame) -> DataFrame:
    """Dossier per business: office addresses, directors, translations, counts of state and name
    changes, custodians, and whether it is in liquidation."""
    offices = (current(address_versions).where(F.col("office_type").isNotNull())
               .groupBy("business_id").agg(F.count("*").alias("office_addresses")))
    names = parties.select(F.col("id").alias("party_id"),
                           F.concat_ws(" ", "first_name", "last_name", "organization_name").alias("name"))
    roles = current(party_role_versions).where(F.col("business_id").isNotNull() & F.col("cessation_date").isNull()) \
        .join(names, "party_id")
    directors = roles.where(F.col("role") == "director").groupBy("business_id").agg(
        F.array_sort(F.collect_set("name")).alias("directors"))
    custodians = roles.where(F.col("role") == "custodian").groupBy("business_id").agg(
        F.array_sort(F.collect_set("name")).alias("custodians"))
    translations = merge_aliases(filings).groupBy("business_id").agg(F.array_sort(F.collect_set("alias")).alias(
        "translations"))
    v1 = business_versions.select(F.col("id").alias("business_id"), F.col("end_transaction_id").alias("t"),
                                  F.col("state").alias("s1"))
    v2 = business_versions.select(F.col("id").alias("business_id"), F.col("transaction_id").alias("t"),
                                  F.col("state").alias("s2"))
    state_changes = (v1.join(v2, ["business_id", "t"]).where(~F.col("s1").eqNullSafe(F.col("s2")))
                     .groupBy("business_id").agg(F.count("*").alias("state_changes")))
    renames = name_changes(filings, business_versions).groupBy("business_id").agg(F.count("*").alias("name_changes"))
    b = businesses.select(F.col("id").alias("business_id"), "identifier", "legal_name", "legal_type", "state",
                          (F.col("state") == "LIQUIDATION").alias("in_liquidation"))
    out = b
    for part in (offices, directors, custodians, translations, state_changes, renames):
        out = out.join(part, "business_id", "left")
    return out.select("business_id", "identifier", "legal_name", "legal_type", "state", "in_liquidation",
                      F.coalesce("office_addresses", F.lit(0)).cast("bigint").alias("office_addresses"),
                      F.coalesce("directors", F.array().cast("array<string>")).alias("directors"),
                      F.coalesce("custodians", F.array().cast("array<string>")).alias("custodians"),
                      F.coalesce("translations", F.array().cast("array<string>")).alias("translations"),
                      F.coalesce("state_changes", F.lit(0)).cast("bigint").alias("state_changes"),
                      F.coalesce("name_changes", F.lit(0)).cast("bigint").alias("name_changes"))


def task_lists(businesses: DataFrame, filings: DataFrame, address_versions: DataFrame,
               party_role_versions: DataFrame, parties: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Ordered to-dos per business: a conversion when the firm has compliance warnings, unfinished
    filings, then one annual report per open year (skipping one year per pending report); only the
    first report is enabled, and only when nothing is pending."""
    warned = compliance_warnings(businesses, filings, address_versions, party_role_versions, parties) \
        .select("business_id").distinct()
    conversion = warned.select("business_id", F.lit(0).alias("grp"), F.lit(None).cast("timestamp").alias("k1"),
                               F.lit(None).cast("bigint").alias("k2"), F.lit("conversion").alias("task"),
                               F.lit(None).cast("bigint").alias("filing_id"), F.lit(None).cast("int").alias("ar_year"))
    open_filings = filings.where(F.col("status").isin(*UNFINISHED))
    pending = open_filings.select("business_id", F.lit(1).alias("grp"), F.col("filing_date").alias("k1"),
                                  F.col("id").alias("k2"), F.lit("filing").alias("task"), F.col("id").alias("filing_id"),
                                  F.lit(None).cast("int").alias("ar_year"))
    open_ars = (open_filings.where(F.col("filing_type") == "annualReport").groupBy("business_id")
                .agg(F.count("*").alias("open_ars")))
    any_open = open_filings.groupBy("business_id").agg(F.lit(True).alias("blocked"))
    years = (ar_obligations(businesses, as_of).join(open_ars, "business_id", "left")
             .withColumn("r", F.row_number().over(Window.partitionBy("business_id").orderBy("ar_year")))
             .where(F.col("r") > F.coalesce("open_ars", F.lit(0))))
    ars = years.select("business_id", F.lit(2).alias("grp"), F.lit(None).cast("timestamp").alias("k1"),
                       F.col("ar_year").cast("bigint").alias("k2"), F.lit("annualReport").alias("task"),
                       F.lit(None).cast("bigint").alias("filing_id"), "ar_year")
    tasks = conversion.unionByName(pending).unionByName(ars)
    w = Window.partitionBy("business_id").orderBy("grp", F.col("k1").asc_nulls_last(), "k2")
    ranked = tasks.withColumn("order", F.row_number().over(w)).join(any_open, "business_id", "left")
    first_ar = ranked.where(F.col("task") == "annualReport").groupBy("business_id").agg(F.min("order").alias("first_ar"))
    return ranked.join(first_ar, "business_id", "left").select(
        "business_id", F.col("order").cast("int").alias("order"), "task", "filing_id", "ar_year",
        F.when(F.col("task") == "annualReport",
               (F.col("order") == F.col("first_ar")) & F.col("blocked").isNull()).otherwise(F.lit(True))
        .alias("enabled"))


def tax_authority_requests(filings: DataFrame, businesses: DataFrame, business_versions: DataFrame,
                           party_role_versions: DataFrame, address_versions: DataFrame) -> DataFrame:
    """Requests owed to the tax authority per completed firm filing; changes need a 15-character number."""
    firms = businesses.where(F.col("legal_type").isin("SP", "GP")).select(
        F.col("id").alias("business_id"), (F.length("tax_id") == 15).alias("has_bn15"))
    f = (filings.where(F.col("status") == "COMPLETED").join(firms, "business_id")
         .select(F.col("id").alias("filing_id"), "business_id", "filing_type", F.col("transaction_id").alias("T"),
                 "has_bn15"))
    renamed = name_changes(filings, business_versions).select("filing_id", F.lit("CHANGE_NAME").alias("request"))
    roles = party_role_versions.where(F.col("business_id").isNotNull())
    opened = roles.select("business_id", F.col("transaction_id").alias("T"))
    closed = roles.select("business_id", F.col("end_transaction_id").alias("T"))
    party_changed = (f.join(opened.unionByName(closed).distinct(), ["business_id", "T"], "left_semi")
                     .select("filing_id", F.lit("CHANGE_PARTY").alias("request")))
    office = address_versions.where(F.col("office_type") == "businessOffice").select(
        "business_id", F.col("end_transaction_id").alias("T"), "address_type").distinct()
    address_changed = f.join(office, ["business_id", "T"]).select(
        "filing_id", F.when(F.col("address_type") == "delivery", "CHANGE_DELIVERY_ADDRESS")
        .otherwise("CHANGE_MAILING_ADDRESS").alias("request"))
    by_type = f.select("filing_id", F.when(F.col("filing_type") == "registration", "REGISTER")
                       .when(F.col("filing_type").isin("dissolution", "putBackOn"), "CHANGE_STATUS").alias("request")) \
        .where(F.col("request").isNotNull())
    change_rows = (renamed.unionByName(party_changed).unionByName(address_changed)
                   .join(f.where(F.col("filing_type").isin("changeOfRegistration", "correction", "conversion"))
                         .select("filing_id"), "filing_id", "left_semi"))
    requests = by_type.unionByName(change_rows).distinct()
    return requests.join(f.select("filing_id", "business_id", "has_bn15"), "filing_id").select(
        "filing_id", "business_id", "request", "has_bn15",
        ((F.col("request") != "REGISTER") & ~F.col("has_bn15")).alias("blocked"))


#: Filings that list the people and organisations of a firm.
FIRM_LISTS = ("registration", "conversion", "correction", "changeOfRegistration")


def listed_members(filings: DataFrame) -> DataFrame:
    """The members (id, name) that completed filings list for a firm; those who only submit a filing are none."""
    v = F.col("__body")

    def members(section: str) -> Column:
        roles = lambda p: F.transform(p["roles"], lambda r: F.regexp_replace(F.lower(F.trim(r)), r"\s+", "_"))
        belongs = lambda p: p["name_key"].isNotNull() & (F.size(F.array_except(roles(p), F.array(*map(F.lit, SUBMITTERS)))) > 0)
        return F.transform(F.filter(fp.parties(v, f"$.filing.{section}.parties"), belongs),
                           lambda p: F.struct(p["officer_id"].alias("id"), p["name_key"].alias("name")))

    read = filings.where((F.col("status") == "COMPLETED") & may_have_keys("filing_json", "parties")).withColumn("__body", parse_body("filing_json"))
    return (read.select(F.col("id").alias("filing_id"), F.array_distinct(F.concat(*map(members, FIRM_LISTS))).alias("members"))
            .where(F.size("members") > 0))


def member_changes(now: Column, before: Column) -> Column:
    """Renamed, new and ceased members between two lists (change, party_id, old, new).

    Members with the same id are the same. Those whose id is missing or not on the other list are matched by name.
    """
    def change(kind: str, party_id: Column, old: Column, new: Column) -> Column:
        return F.struct(F.lit(kind).alias("change"), party_id.alias("party_id"), old.alias("old"), new.alias("new"))

    def unmatched(some: Column, others: Column) -> Column:
        return F.filter(some, lambda m: ~F.exists(others, lambda o: F.coalesce(o["id"] == m["id"], F.lit(False))))

    def unnamed(some: Column, others: Column) -> Column:
        return F.filter(some, lambda m: ~F.exists(others, lambda o: o["name"] == m["name"]))

    none = F.lit(None).cast("string")
    same_id = F.flatten(F.transform(now, lambda m: F.transform(
        F.filter(before, lambda o: (o["id"] == m["id"]) & (o["name"] != m["name"])), lambda o: change("PARTY_RENAMED", m["id"], o["name"], m["name"]))))
    joined, left = unmatched(now, before), unmatched(before, now)
    return F.concat(same_id, F.transform(unnamed(joined, left), lambda m: change("PARTY_NEW", m["id"], none, m["name"])),
                    F.transform(unnamed(left, joined), lambda m: change("PARTY_CEASED", m["id"], m["name"], none)))


def registration_changes(filings: DataFrame, address_versions: DataFrame, business_versions: DataFrame) -> DataFrame:
    """What each completed registration change altered: (filing_id, change, party_id, old, new).

    Name, industry code and office addresses (country and type ignored) are compared with the registry as it
    stood at the previous completed filing, members with the previous filing that lists the firm's members.
    """
    completed = filings.where(F.col("status") == "COMPLETED")
    wanted = completed.where(F.col("filing_type") == "changeOfRegistration").select(F.col("id").alias("filing_id"), "business_id")
    firms = filings.join(wanted.select("business_id").distinct(), "business_id", "left_semi")
    # The pairs feed several joins; they are materialised once in the shared checkpoint folder.
    ensure_checkpoint_dir(filings.sparkSession)
    prev = previous_completed_filing(firms).join(wanted, "filing_id", "left_semi").where(F.col("previous_filing_id").isNotNull()).checkpoint()
    # Only the registration changes and their previous filings need a point-in-time state.
    needed = prev.select(F.col("filing_id").alias("id")).unionByName(prev.select(F.col("previous_filing_id").alias("id"))).distinct()
    probes = firms.where(F.col("transaction_id").isNotNull()).join(needed, "id", "left_semi")
    bv = business_versions.select(F.col("id").alias("business_id"), "transaction_id", "end_transaction_id",
                                  "operation_type", "legal_name", "naics_code")
    levels = txn_levels((filings, "transaction_id"), (business_versions, "transaction_id"))
    state = (visible_at(txn_probes(probes), bv, ["business_id"], "T", levels).groupBy("filing_id")
             .agg(F.max(F.struct("version_txn", "legal_name", "naics_code")).alias("now")))
    before = state.select(F.col("filing_id").alias("previous_filing_id"), F.col("now").alias("then"))
    fields = F.array(*(F.struct(F.lit(n).alias("change"), F.col(f"then.{c}").alias("old"), F.col(f"now.{c}").alias("new"))
                       for n, c in (("NAME", "legal_name"), ("NAICS", "naics_code"))))
    scalar = prev.join(state, "filing_id").join(before, "previous_filing_id").select("filing_id", F.inline(fields))
    place = F.concat_ws(", ", "street", "city", "region", "postal_code")
    offices = offices_as_of(probes, address_versions).select("filing_id", "office_type", "address_type", place.alias("new"))
    offices_then = offices.select(F.col("filing_id").alias("previous_filing_id"), "office_type", "address_type", F.col("new").alias("old"))
    moved = prev.join(offices, "filing_id").join(offices_then, ["previous_filing_id", "office_type", "address_type"], "left").select(
        "filing_id", F.concat(F.lit("ADDRESS_"), F.upper("address_type")).alias("change"), "old", "new")
    altered = scalar.unionByName(moved).where(~F.col("old").eqNullSafe(F.col("new"))).distinct()

    lists = listed_members(firms).checkpoint()  # small; the bodies are read once
    dated = firms.join(lists.select(F.col("filing_id").alias("id")), "id", "left_semi").where("effective_date is not null")
    earlier = latest_with_lower_key(dated, "business_id", "effective_date", "id", F.lit(True), "previous_filing_id").select(
        F.col("id").alias("filing_id"), "previous_filing_id").where("previous_filing_id is not null")
    pairs = earlier.join(wanted, "filing_id", "left_semi").join(lists, "filing_id").join(
        lists.select(F.col("filing_id").alias("previous_filing_id"), F.col("members").alias("earlier_members")), "previous_filing_id")
    members = pairs.select("filing_id", F.inline(member_changes(F.col("members"), F.col("earlier_members"))))
    return members.unionByName(altered.withColumn("party_id", F.lit(None).cast("bigint")))


def run_business_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return business_profiles(t.businesses, t.filings, t.users, t.address_versions, t.party_role_versions, t.parties)


def run_business_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return business_summaries(t.businesses, t.business_versions, t.filings, t.address_versions,
                              t.party_role_versions, t.parties)


def run_task_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return task_lists(t.businesses, t.filings, t.address_versions, t.party_role_versions, t.parties)


def run_tax_authority_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return tax_authority_requests(t.filings, t.businesses, t.business_versions, t.party_role_versions,
                                  t.address_versions)


def run_registration_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return registration_changes(t.filings, t.address_versions, t.business_versions)
