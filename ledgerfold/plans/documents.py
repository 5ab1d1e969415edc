"""What each filing shows and costs: fee codes, display names, ledger rows, documents, report data,
registrar, comments, aliases and resolutions, revisions and notifications."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.functions import filing_parts as fp
from ledgerfold.functions.calendar import local_wall_clock
from ledgerfold.functions.json_body import get_array, get_bool, get_date, get_int, get_str, is_object, parse_body
from ledgerfold.functions.names import user_display_name
from ledgerfold.functions.rules import (
    DISPLAY_NAMES, DISPLAY_NAMES_BY_LEGAL_TYPE, FREE_DIRECTOR_CHANGE_CODES, NO_FEE_FILINGS, SECTION_DOCUMENTS,
    fee_code_table, registrar_table,
)
from ledgerfold.operators.intervals import prefix_max
from ledgerfold.operators.versions import current, txn_levels
from ledgerfold.plans.apply import filing_comments, merge_aliases
from ledgerfold.plans.filings import explode_legal_filings, localize_filing_times
from ledgerfold.plans.temporal import offices_as_of, parties_as_of, shares_as_of, snapshot_as_of
from ledgerfold.sources.tables import Tables

V = "__body"


def _bodies(filings: DataFrame) -> DataFrame:
    return filings.withColumn(V, parse_body("filing_json")).where(F.col(V).isNotNull())


def fee_codes(filings: DataFrame, businesses: DataFrame) -> DataFrame:
    """Fee code per legal filing section by legal type, with correction, order, free and priority rules."""
    v = F.col(V)
    name = get_str(v, "$.filing.header.name")
    priority = F.coalesce(get_bool(v, "$.filing.header.priority"), F.lit(False))
    waive = F.coalesce(get_bool(v, "$.filing.header.waiveFees"), F.lit(False))
    lt = F.when(name == "incorporationApplication", get_str(v, "$.filing.incorporationApplication.nameRequest.legalType")) \
        .when(name == "registration", get_str(v, "$.filing.registration.nameRequest.legalType")) \
        .otherwise(F.col("legal_type"))
    actions = F.flatten(F.transform(
        F.coalesce(get_array(v, "$.filing.changeOfDirectors.directors"), F.array().cast("array<variant>")),
        lambda d: F.transform(F.coalesce(get_array(d, "$.actions"), F.array().cast("array<variant>")),
                              lambda a: F.try_variant_get(a, "$", "string"))))
    free_cod = F.forall(actions, lambda a: a.isin("nameChanged", "addressChanged"))
    b = businesses.select(F.col("id").alias("business_id"), "legal_type")
    f = _bodies(filings).join(b, "business_id", "left").select(
        F.col("id").alias("filing_id"), name.alias("header_name"), lt.alias("fee_legal_type"), priority.alias("priority"),
        waive.alias("waive_fees"), free_cod.alias("free_cod"),
        is_object(v, "$.filing.correction").alias("is_correction"))
    sections = explode_legal_filings(filings).select("filing_id", "section", "position")
    codes = F.broadcast(fee_code_table(filings.sparkSession).select(
        F.col("filing").alias("section"), F.col("legal_type").alias("fee_legal_type"), "fee_code"))
    free = F.broadcast(filings.sparkSession.createDataFrame(list(FREE_DIRECTOR_CHANGE_CODES),
                                                            "fee_legal_type string, free_code string"))
    regular = (f.where(~F.col("is_correction") & ~F.coalesce(F.col("header_name").isin(*NO_FEE_FILINGS), F.lit(False)))
               .join(sections, "filing_id").join(codes, ["section", "fee_legal_type"], "left")
               .join(free, "fee_legal_type", "left")
               .select("filing_id", "section",
                       F.when((F.col("section") == "changeOfDirectors") & F.col("free_cod"), F.col("free_code"))
                       .otherwise(F.col("fee_code")).alias("fee_code"),
                       F.when(F.col("section").isin("changeOfDirectors", "changeOfAddress")
                              & (F.col("header_name") == "annualReport"), F.lit(False))
                       .otherwise(F.col("priority")).alias("priority"), "waive_fees")
               .where(F.col("fee_code").isNotNull()))
    corrections = (f.where(F.col("is_correction"))
                   .join(codes.where(F.col("section") == "correction").drop("section"), "fee_legal_type", "left")
                   .select("filing_id", F.lit("correction").alias("section"), "fee_code", "priority", "waive_fees"))
    orders = (f.where(~F.col("is_correction") & F.coalesce(F.col("header_name").isin(*NO_FEE_FILINGS), F.lit(False)))
              .select("filing_id", F.col("header_name").alias("section"), F.lit("NOFEE").alias("fee_code"),
                      F.lit(False).alias("priority"), F.lit(False).alias("waive_fees")))
    return regular.unionByName(corrections).unionByName(orders)


def legal_type_at(filings: DataFrame, business_versions: DataFrame) -> DataFrame:
    """(filing_id, legal_type_at): the business's legal type at the filing's transaction, or today's if it has none."""
    at_txn = snapshot_as_of(filings, business_versions).select("filing_id", F.col("legal_type").alias("legal_type_at"))
    today = current(business_versions).groupBy(F.col("id").alias("business_id")).agg(
        F.max_by("legal_type", "transaction_id").alias("legal_type_at"))
    unapplied = filings.where(F.col("transaction_id").isNull()).select(F.col("id").alias("filing_id"), "business_id")
    return at_txn.unionByName(unapplied.join(today, "business_id", "left").select("filing_id", "legal_type_at"))


def filing_display_names(filings: DataFrame, business_versions: DataFrame) -> DataFrame:
    """Human name of each filing by its type and the legal type at its transaction.

    Annual reports add their year, corrections the name of the filing they correct, and filings that a
    completed correction replaced the word Corrected. Types without a name show their own words.
    """
    general = F.create_map(*[F.lit(x) for row in DISPLAY_NAMES for x in row])
    special = F.create_map(*[F.lit(x) for kind, lt, name in DISPLAY_NAMES_BY_LEGAL_TYPE for x in (f"{kind} {lt}", name)])
    words = F.trim(F.initcap(F.regexp_replace("filing_type", "([A-Z])", " $1")))
    year = get_int(parse_body("meta_data"), "$.annualReport.annualReportFilingYear")
    corrected = get_int(parse_body("filing_json"), "$.filing.correction.correctedFilingId")
    read = filings.select(
        F.col("id").alias("filing_id"), "filing_type", "parent_filing_id", words.alias("words"),
        F.when(F.col("filing_type") == "annualReport", year).alias("year"),
        F.when(F.col("filing_type") == "correction", corrected).alias("corrected_id"))
    name = F.coalesce(F.try_element_at(special, F.concat_ws(" ", "filing_type", "legal_type_at")),
                      F.try_element_at(general, F.col("filing_type")), F.col("words"))
    named = read.join(legal_type_at(filings, business_versions), "filing_id", "left").withColumn(
        "name", F.concat(name, F.coalesce(F.concat(F.lit(" ("), F.col("year").cast("string"), F.lit(")")), F.lit(""))))
    # Few filings correct another or were corrected. What they add to a name is found for those only, then joined by filing.
    targets = named.select(F.col("filing_id").alias("corrected_id"), F.col("name").alias("target"))
    correcting = (read.where(F.col("corrected_id").isNotNull()).select("filing_id", "corrected_id")
                  .join(targets, "corrected_id").select("filing_id", "target"))
    done = filings.where((F.col("filing_type") == "correction") & (F.col("status") == "COMPLETED")).select(
        F.col("id").alias("parent_filing_id"), F.lit(" - Corrected").alias("suffix"))
    replaced = (filings.where(F.col("parent_filing_id").isNotNull()).select(F.col("id").alias("filing_id"), "parent_filing_id")
                .join(done, "parent_filing_id").select("filing_id", "suffix"))
    shown = F.when(F.col("corrected_id").isNotNull(), F.concat_ws(" - ", "name", "target")).otherwise(F.col("name"))
    return named.join(correcting, "filing_id", "left").join(replaced, "filing_id", "left").select(
        "filing_id", "legal_type_at", F.concat(shown, F.coalesce("suffix", F.lit(""))).alias("display_name"))


STAFF_ROLES = ("staff", "system")


def filing_ledger(filings: DataFrame, businesses: DataFrame, users: DataFrame, business_versions: DataFrame,
                  comments: DataFrame, viewer_is_staff: bool = False) -> DataFrame:
    """Completed and paid filings with display name, submitter (redacted for staff when the viewer is
    not staff), comment count, correction link and court order."""
    names = filing_display_names(filings, business_versions)
    u = users.select(F.col("id").alias("submitter_id"),
                     user_display_name(F.col("username"), F.col("firstname"), F.col("lastname")).alias("user_name"))
    counts = all_filing_comments(filings, comments).where("comment_filing_id is not null").groupBy(
        F.col("comment_filing_id").alias("filing_id")).agg(F.count("*").alias("comment_count"))
    roles = F.coalesce(F.lower(F.col("submitter_roles")), F.lit(""))
    staff = F.exists(F.split(roles, ","), lambda r: F.trim(r).isin(*STAFF_ROLES))
    submitter = F.when(F.col("user_name").isNull() | (staff & F.lit(not viewer_is_staff)), F.lit("Registry Staff")) \
        .otherwise(F.col("user_name"))
    return (filings.where(F.col("status").isin("COMPLETED", "PAID"))
            .join(businesses.select(F.col("id").alias("business_id")), "business_id", "left_semi")
            .join(u, "submitter_id", "left")
            .select(F.col("id").alias("filing_id"), "business_id", "filing_type", "status", "filing_date",
                    "effective_date", submitter.alias("submitter"), "parent_filing_id", "court_order_file_number",
                    "court_order_effect_of_order")
            .join(names, "filing_id", "left").join(counts, "filing_id", "left")
            .withColumn("comment_count", F.coalesce("comment_count", F.lit(0)).cast("bigint")))


def document_manifest(filings: DataFrame, business_versions: DataFrame) -> DataFrame:
    """Documents that exist for each filing: receipt, filing copies and certificates.

    A receipt needs a completed payment. Paid filings have a copy of the filing (registrations get theirs
    on completion); completed ones have a copy of each section applied and the documents that section
    yields for the legal type at the filing's transaction. Certificates of a name change need a new name.
    Drafts, pending and paper-only filings and conversions have none.
    """
    v = F.col("__meta")
    sections = F.coalesce(F.try_variant_get(v, "$.legalFilings", "array<string>"), F.array().cast("array<string>"))
    f = (filings.withColumn("__meta", parse_body("meta_data")).select(
        F.col("id").alias("filing_id"), "filing_type", "status", F.coalesce("paper_only", F.lit(False)).alias("paper_only"),
        F.col("payment_completion_date").isNotNull().alias("paid"), sections.alias("sections"),
        get_str(v, "$.alteration.toLegalName").isNotNull().alias("altered_name"),
        get_str(v, "$.correction.toLegalName").isNotNull().alias("corrected_name"))
        .join(legal_type_at(filings, business_versions), "filing_id", "left"))
    kind, lt = F.col("filing_type"), F.col("legal_type_at")
    none = F.array().cast("array<string>")
    yields = F.create_map(*[x for section, types, documents in SECTION_DOCUMENTS for t in types
                            for x in (F.lit(f"{section} {t}"), F.array(*map(F.lit, documents)))])
    extra = F.array_distinct(F.flatten(F.transform("sections", lambda s: F.coalesce(
        F.try_element_at(yields, F.concat_ws(" ", s, lt)), none))))
    extra = F.when((kind == "correction") & ~F.col("corrected_name"), F.array_remove(extra, "certificate")).otherwise(extra)
    renamed = ((kind == "alteration") & F.col("altered_name")) | (
        (kind == "specialResolution") & F.array_contains("sections", "changeOfName"))
    # A cooperative's resolution shows the name change by its certificate only.
    copies = F.when((kind == "specialResolution") & F.coalesce(lt == "CP", F.lit(False)),
                    F.array_remove("sections", "changeOfName")).otherwise(F.col("sections"))
    receipt = F.when(F.col("paid"), F.array(F.lit("receipt"))).otherwise(none)
    certificate = F.when(renamed, F.array(F.lit("certificateOfNameChange"))).otherwise(none)
    documents = (F.when(F.col("paper_only") | (kind == "conversion") | F.col("status").isin("DRAFT", "PENDING", "PAPER_ONLY"), none)
                 .when((F.col("status") == "PAID") & (kind != "registration"), F.concat(receipt, F.array(kind)))
                 .when(F.col("status").isin("COMPLETED", "CORRECTED"), F.concat(receipt, copies, extra, certificate))
                 .otherwise(receipt))
    return f.select("filing_id", "status", "legal_type_at", documents.alias("documents"))


def registrar_in_office(filings: DataFrame) -> DataFrame:
    """Registrar whose term covers each filing's effective date (local wall clock); the list has four
    terms, so it is broadcast and matched with a range condition."""
    reg = F.broadcast(registrar_table(filings.sparkSession))
    f = filings.where(F.col("effective_date").isNotNull()).select(
        F.col("id").alias("filing_id"), local_wall_clock(F.col("effective_date")).alias("local_effective"))
    cond = (F.col("local_effective") >= F.col("start_local")) & (
        F.col("end_local").isNull() | (F.col("local_effective") <= F.col("end_local")))
    return f.join(reg, cond, "left").select("filing_id", F.col("name").alias("registrar_name"),
                                            F.col("title").alias("registrar_title"))


def filing_report_data(filings: DataFrame, business_versions: DataFrame, party_role_versions: DataFrame,
                       parties: DataFrame) -> DataFrame:
    """Per-filing report record: local date string, meeting text, directors appointed and ceased, offices,
    name and type before and after, completing party and registrar."""
    v = F.col(V)
    directors = fp.parties(v, "$.filing.changeOfDirectors.directors")
    actions = F.transform(F.coalesce(get_array(v, "$.filing.changeOfDirectors.directors"),
                                     F.array().cast("array<variant>")),
                          lambda d: F.transform(F.coalesce(get_array(d, "$.actions"), F.array().cast("array<variant>")),
                                                lambda a: F.try_variant_get(a, "$", "string")))
    zipped = F.arrays_zip(directors.alias("d"), actions.alias("a"))
    body = filings.withColumn(V, parse_body("filing_json")).select(
        F.col("id").alias("filing_id"), "transaction_id",
        F.when(is_object(v, "$.filing.annualReport"),
               F.coalesce(get_str(v, "$.filing.annualReport.annualGeneralMeetingDate"), F.lit("No AGM")))
        .alias("agm_text"),
        F.transform(F.filter(zipped, lambda z: F.array_contains(z["a"], "appointed")), lambda z: z["d"]["name_key"])
        .alias("directors_appointed"),
        F.transform(F.filter(zipped, lambda z: F.array_contains(z["a"], "ceased")), lambda z: z["d"]["name_key"])
        .alias("directors_ceased"),
        F.transform(fp.offices(v, "$.filing.changeOfAddress.offices"),
                    lambda o: F.concat_ws(" ", o["office_type"], o["address_type"], o["address"]["city"]))
        .alias("offices"))
    when = localize_filing_times(filings).select("filing_id", "report_string")
    snap = snapshot_as_of(filings, business_versions).select("filing_id", F.col("legal_name").alias("name_at"),
                                                             F.col("legal_type").alias("type_at"))
    p = parties.select(F.col("id").alias("party_id"),
                       F.concat_ws(" ", "first_name", "last_name", "organization_name").alias("party_name"))
    completing = (party_role_versions.where((F.col("role") == "completing_party") & F.col("filing_id").isNotNull())
                  .join(p, "party_id").groupBy("filing_id").agg(F.min("party_name").alias("completing_party")))
    return (body.join(when, "filing_id", "left").join(snap, "filing_id", "left")
            .join(completing, "filing_id", "left").join(registrar_in_office(filings), "filing_id", "left")
            .drop("transaction_id"))


def all_filing_comments(filings: DataFrame, comments: DataFrame) -> DataFrame:
    """Comments that staff wrote on filings and businesses, and those that each correction adds."""
    written = comments.select(F.col("filing_id").alias("comment_filing_id"), "business_id", F.col("author_id").alias("submitter_id"),
                              "timestamp", F.col("text").alias("comment"))
    return written.unionByName(filing_comments(filings).select(written.columns))


def comment_threads(filings: DataFrame, comments: DataFrame, users: DataFrame) -> DataFrame:
    """Every comment with its author's display name; without a filing, it is about the business as a whole.

    A comment on a filing belongs to that filing's business, whether it names one or not.
    """
    u = users.select(F.col("id").alias("submitter_id"),
                     user_display_name(F.col("username"), F.col("firstname"), F.col("lastname")).alias("author"))
    owners = filings.select(F.col("id").alias("comment_filing_id"), F.col("business_id").alias("owner_id"))
    return all_filing_comments(filings, comments).join(owners, "comment_filing_id", "left").join(u, "submitter_id", "left").select(
        F.col("comment_filing_id").alias("filing_id"), F.coalesce("owner_id", "business_id").alias("business_id"), "timestamp", "comment",
        F.coalesce("author", F.lit("Registry Staff")).alias("author"))


def aliases_and_resolutions(filings: DataFrame) -> DataFrame:
    """Aliases (name translations) and special resolutions of each business, with the signing party."""
    aliases = merge_aliases(filings).select(
        "business_id", F.lit("TRANSLATION").alias("type"), F.col("alias").alias("value"),
        F.lit(None).cast("date").alias("resolution_date"), F.lit(None).cast("string").alias("signatory"), "filing_id")
    s = "$.filing.specialResolution"
    v = F.col(V)
    res = (_bodies(filings).where((F.col("status") == "COMPLETED") & is_object(v, s))
           .select("business_id", F.lit("SPECIAL").alias("type"), get_str(v, f"{s}.resolution").alias("value"),
                   get_date(v, f"{s}.resolutionDate").alias("resolution_date"),
                   F.concat_ws(" ", get_str(v, f"{s}.signatory.givenName"), get_str(v, f"{s}.signatory.familyName"))
                   .alias("signatory"), F.col("id").alias("filing_id")))
    return aliases.unionByName(res)


def names_and_resolutions_as_of(filings: DataFrame) -> DataFrame:
    """Name translations and the latest special resolution date of each business at each completed
    filing's transaction (values written by filings at or before it)."""
    v = F.col(V)
    f = _bodies(filings).where((F.col("status") == "COMPLETED") & F.col("transaction_id").isNotNull())
    translations = F.coalesce(*[get_array(v, f"$.filing.{s}.nameTranslations") for s in
                                ("incorporationApplication", "transition", "alteration", "correction")])
    rows = f.select("business_id", F.col("transaction_id").alias("pos"),
                    F.when(translations.isNotNull(), F.struct(F.col("transaction_id").alias("t"), F.transform(
                        translations, lambda x: F.upper(get_str(x, "$.name"))).alias("names"))).alias("tr"),
                    F.when(is_object(v, "$.filing.specialResolution"), F.struct(
                        get_date(v, "$.filing.specialResolution.resolutionDate").alias("d"))).alias("res"))
    probes = filings.where((F.col("status") == "COMPLETED") & F.col("transaction_id").isNotNull()).select(
        F.col("id").alias("filing_id"), "business_id", F.col("transaction_id").alias("T"))
    levels = txn_levels((filings, "transaction_id"))
    out = prefix_max(probes, rows, ["business_id"], ["filing_id"], "T", "pos",
                     {"tr": F.col("tr"), "res": F.col("res")}, levels, inclusive=True)
    return out.select("filing_id", "business_id",
                      F.coalesce(F.col("tr.names"), F.array().cast("array<string>")).alias("translations"),
                      F.col("res.d").alias("latest_resolution_date"))


def filing_revisions(filings: DataFrame, business_versions: DataFrame, address_versions: DataFrame,
                     party_role_versions: DataFrame, parties: DataFrame, share_class_versions: DataFrame) -> DataFrame:
    """The whole company as it stood at each completed filing; paid and pending filings as they were submitted.

    A completed filing has the business's name, type and state and its lists of
    offices, parties and share classes at the filing's transaction. Others have the
    technical correction that staff made to them (source), or else their body.
    """
    def listed(rows: DataFrame, name: str) -> DataFrame:
        one = F.struct(*(c for c in rows.columns if c != "filing_id"))
        return rows.groupBy("filing_id").agg(F.array_sort(F.collect_list(one)).alias(name))

    lists = [listed(offices_as_of(filings, address_versions), "offices"),
             listed(parties_as_of(filings, party_role_versions, parties, address_versions), "parties"),
             listed(shares_as_of(filings, share_class_versions), "share_classes")]
    rebuilt = snapshot_as_of(filings, business_versions).select("filing_id", F.lit("revision").alias("source"), "legal_name", "legal_type", "state")
    for rows in lists:
        rebuilt = rebuilt.join(rows, "filing_id", "left")
    names = ("offices", "parties", "share_classes")
    rebuilt = rebuilt.select("filing_id", "source", "legal_name", "legal_type", "state", *(F.coalesce(n, F.array()).alias(n) for n in names),
                             F.lit(None).cast("string").alias("body"))
    pending = filings.where(F.col("status").isin("PAID", "PENDING") & F.col("transaction_id").isNull()).select(
        F.col("id").alias("filing_id"), F.when(F.col("tech_correction_json").isNotNull(), "technical_correction").otherwise("body").alias("source"),
        F.coalesce("tech_correction_json", "filing_json").alias("body"))
    return rebuilt.unionByName(pending, allowMissingColumns=True)


EMAIL_KINDS = {
    "incorporationApplication": "INCORPORATION", "registration": "REGISTRATION", "changeOfRegistration":
    "CHANGE_OF_REGISTRATION", "dissolution": "DISSOLUTION", "annualReport": "ANNUAL_REPORT",
    "changeOfAddress": "CHANGE_OF_ADDRESS", "changeOfDirectors": "CHANGE_OF_DIRECTORS", "alteration": "ALTERATION",
    "correction": "CORRECTION", "specialResolution": "SPECIAL_RESOLUTION", "conversion": "CONVERSION",
}


def notification_outbox(queue_messages: DataFrame, filings: DataFrame, businesses: DataFrame, parties: DataFrame,
                        party_role_versions: DataFrame) -> DataFrame:
    """Route each e-mail event, about a filing or a business, to a notice kind, subject and distinct recipients; completed annual
    reports send nothing."""
    v = parse_body("payload")
    msgs = (queue_messages.where(F.col("subject") == "entity.email").dropDuplicates(["message_id"])
            .select("message_id", get_str(v, "$.email.type").alias("etype"), get_str(v, "$.email.option").alias("option"),
                    get_int(v, "$.email.filingId").alias("filing_id"), get_int(v, "$.email.businessId").alias("named_id"))
            .where(F.coalesce("filing_id", "named_id").isNotNull() & F.col("etype").isNotNull()))
    kinds = F.create_map(*[x for k, val in EMAIL_KINDS.items() for x in (F.lit(k), F.lit(val))])
    msgs = msgs.where(~((F.col("etype") == "annualReport") & (F.col("option") == "COMPLETED")))
    f = filings.select(F.col("id").alias("filing_id"), "business_id",
                       get_str(parse_body("filing_json"), "$.filing.header.email").alias("contact"))
    b = businesses.select(F.col("id").alias("business_id"), "identifier", "legal_name", "legal_type")
    emails = parties.select(F.col("id").alias("party_id"), "email")
    completing = (party_role_versions.where(F.col("role") == "completing_party").join(emails, "party_id")
                  .groupBy("filing_id").agg(F.collect_set("email").alias("completing")))
    owners = (current(party_role_versions).where(F.col("role").isin("partner", "proprietor", "custodian"))
              .join(emails, "party_id").groupBy("business_id").agg(F.collect_set("email").alias("owners")))
    kind = F.concat_ws("_", F.coalesce(F.try_element_at(kinds, F.col("etype")), F.upper("etype")),
                       F.coalesce(F.upper("option"), F.lit("")))
    subject = F.concat(F.coalesce("legal_name", "identifier", F.lit("")), F.lit(" - "),
                       F.coalesce(F.try_element_at(kinds, F.col("etype")), F.col("etype")))
    recipients = F.array_distinct(F.filter(F.concat(
        F.array(F.col("contact")), F.coalesce("completing", F.array().cast("array<string>")),
        F.when(F.col("legal_type").isin("SP", "GP") | (F.col("etype") == "dissolution"),
               F.coalesce("owners", F.array().cast("array<string>"))).otherwise(F.array().cast("array<string>"))),
        lambda e: e.isNotNull() & (F.trim(e) != "")))
    about = msgs.join(f, "filing_id", "left").withColumn("business_id", F.coalesce("business_id", "named_id"))
    return (about.join(b, "business_id", "left")
            .join(completing, "filing_id", "left").join(owners, "business_id", "left")
            .select("message_id", "filing_id", kind.alias("kind"), subject.alias("subject"), recipients.alias("recipients")))


def run_fee_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return fee_codes(t.filings, t.businesses)


def run_filing_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return filing_display_names(t.filings, t.business_versions)


def run_filing_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return filing_ledger(t.filings, t.businesses, t.users, t.business_versions, t.comments)


def run_document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return document_manifest(t.filings, t.business_versions)


def run_registrar_in_office(spark: SparkSession, data_dir: str) -> DataFrame:
    return registrar_in_office(Tables(spark, data_dir).filings)


def run_filing_report_data(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return filing_report_data(t.filings, t.business_versions, t.party_role_versions, t.parties)


def run_comment_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return comment_threads(t.filings, t.comments, t.users)


def run_aliases_and_resolutions(spark: SparkSession, data_dir: str) -> DataFrame:
    return aliases_and_resolutions(Tables(spark, data_dir).filings)


def run_names_and_resolutions_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return names_and_resolutions_as_of(Tables(spark, data_dir).filings)


def run_filing_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return filing_revisions(t.filings, t.business_versions, t.address_versions, t.party_role_versions, t.parties,
                            t.share_class_versions)


def run_notification_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return notification_outbox(t.queue_messages, t.filings, t.businesses, t.parties, t.party_role_versions)
