"""One-off data repairs expressed as set-at-a-time jobs: each returns the rows to change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.functions.json_body import get_date, get_str, has_value, is_object, json_type, parse_body
from ledgerfold.sources.sinks import write_snapshot
from ledgerfold.sources.tables import Tables


def backfill_tax_ids(businesses: DataFrame, legacy_events: DataFrame) -> DataFrame:
    """Non-cooperatives without a tax id take the legacy registry's latest business number."""
    legacy = (legacy_events.where(F.col("bn_15").isNotNull() & (F.trim(F.col("bn_15")) != ""))
              .groupBy("corp_num")
              .agg(F.max_by("bn_15", F.struct("event_timestmp", "event_id")).alias("bn_15"))
              .select(F.concat(F.lit("BC"), F.col("corp_num")).alias("identifier"), "bn_15"))
    need = businesses.where((F.col("legal_type") != "CP") & (F.col("tax_id").isNull() | (F.col("tax_id") == "")))
    return need.join(legacy, "identifier").select(F.col("id").alias("business_id"), "identifier",
                                                  F.col("bn_15").alias("tax_id"))


def apply_tax_ids(businesses: DataFrame, legacy_events: DataFrame) -> DataFrame:
    """The businesses table with backfilled tax ids."""
    fix = backfill_tax_ids(businesses, legacy_events).select(F.col("business_id").alias("id"),
                                                             F.col("tax_id").alias("new_tax_id"))
    return (businesses.join(fix, "id", "left")
            .withColumn("tax_id", F.coalesce("new_tax_id", "tax_id")).drop("new_tax_id")
            .select(*businesses.columns))


def run_backfill_tax_ids_job(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    t = Tables(spark, data_dir)
    return write_snapshot(apply_tax_ids(t.businesses, t.legacy_events), out_dir)


def backfill_business_state(businesses: DataFrame, filings: DataFrame) -> DataFrame:
    """Missing states: HISTORICAL when dissolved by a qualifying filing, ACTIVE when undissolved."""
    v = parse_body("filing_json")
    qualifying = (((F.col("filing_type") == "dissolution")
                   & (F.coalesce(get_str(v, "$.filing.dissolution.dissolutionType").isin("voluntary", "administrative"),
                                 F.lit(False))
                      | ~has_value(v, "$.filing.dissolution")))
                  | (F.col("filing_type") == "voluntaryDissolution"))
    dissolved_by = filings.where(qualifying).select(F.col("business_id").alias("id")).distinct() \
        .withColumn("qualifies", F.lit(True))
    b = businesses.where(F.col("state").isNull()).join(dissolved_by, "id", "left")
    new_state = (F.when(F.col("dissolution_date").isNull(), "ACTIVE")
                 .when(F.col("qualifies"), "HISTORICAL"))
    return b.select(F.col("id").alias("business_id"), new_state.alias("new_state"))


def backfill_ar_year(filings: DataFrame, business_versions: DataFrame) -> DataFrame:
    """Report year for annual-report metadata lacking it: legacy from the report date, native from the version."""
    m = parse_body("meta_data")
    f = (filings.where((F.col("filing_type") == "annualReport") & F.col("meta_data").isNotNull())
         .withColumn("__m", m).where(F.col("__m").isNotNull())
         .where(~has_value(F.col("__m"), "$.annualReport.annualReportFilingYear")))
    legacy = f.where(F.col("source") == "LEGACY").select(
        F.col("id").alias("filing_id"), "source",
        F.year(get_date(F.col("__m"), "$.annualReport.annualReportDate")).cast("int").alias("ar_filing_year"))
    versions = business_versions.select(F.col("id").alias("business_id"), "transaction_id",
                                        F.col("last_ar_year").alias("ar_filing_year")) \
        .dropDuplicates(["business_id", "transaction_id"])
    native = (f.where(F.col("source") == "NATIVE").join(versions, ["business_id", "transaction_id"])
              .select(F.col("id").alias("filing_id"), "source", F.col("ar_filing_year").cast("int")))
    return legacy.unionByName(native)


def backfill_alteration_meta(filings: DataFrame) -> DataFrame:
    """From/to legal type and name of completed alterations, rebuilt from their bodies."""
    v = parse_body("filing_json")
    f = filings.where((F.col("filing_type") == "alteration") & (F.col("status") == "COMPLETED")).withColumn("__b", v) \
        .where(F.col("__b").isNotNull())
    b = F.col("__b")
    from_type = get_str(b, "$.filing.business.legalType")
    to_type = get_str(b, "$.filing.alteration.business.legalType")
    both_types = (F.coalesce(from_type, F.lit("")) != "") & (F.coalesce(to_type, F.lit("")) != "")
    has_nr = is_object(b, "$.filing.alteration.nameRequest")
    ident = get_str(b, "$.filing.business.identifier")
    to_name = F.coalesce(get_str(b, "$.filing.alteration.nameRequest.legalName"),
                         F.concat(ident.substr(F.lit(3), F.length(ident)), F.lit(" B.C. LTD.")))
    from_name = get_str(b, "$.filing.business.legalName")
    names_differ = has_nr & ~from_name.eqNullSafe(to_name)
    return f.select(F.col("id").alias("filing_id"), F.array(F.lit("alteration")).alias("legal_filings"),
                    F.when(both_types, from_type).alias("from_legal_type"),
                    F.when(both_types, to_type).alias("to_legal_type"),
                    F.when(names_differ, from_name).alias("from_legal_name"),
                    F.when(names_differ, to_name).alias("to_legal_name"))


def backfill_user_names(users: DataFrame, directory: DataFrame) -> DataFrame:
    """Users with both names blank take first name, last name and email from a directory keyed by username."""
    blank = (F.coalesce(F.trim("firstname"), F.lit("")) == "") & (F.coalesce(F.trim("lastname"), F.lit("")) == "")
    d = directory.select("username", F.col("firstname").alias("d_first"), F.col("lastname").alias("d_last"),
                         F.col("email").alias("d_email"))
    return (users.where(blank).join(d, "username")
            .select(F.col("id").alias("user_id"), "username", F.col("d_first").alias("firstname"),
                    F.col("d_last").alias("lastname"), F.coalesce("d_email", "email").alias("email")))


def run_backfill_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return backfill_tax_ids(t.businesses, t.legacy_events)


def run_backfill_business_state(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return backfill_business_state(t.businesses, t.filings)


def run_backfill_ar_year(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return backfill_ar_year(t.filings, t.business_versions)


def run_backfill_alteration_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    return backfill_alteration_meta(Tables(spark, data_dir).filings)


BACKFILL_TAX_IDS_SQL = """
WITH l AS (SELECT corp_num, arg_max_null(bn_15, (event_timestmp, event_id)) AS bn_15 FROM legacy_events
           WHERE bn_15 IS NOT NULL AND trim(bn_15) <> '' GROUP BY corp_num)
SELECT b.id AS business_id, b.identifier, l.bn_15 AS tax_id
FROM businesses b JOIN l ON 'BC' || l.corp_num = b.identifier
WHERE b.legal_type <> 'CP' AND (b.tax_id IS NULL OR b.tax_id = '')
"""

BACKFILL_BUSINESS_STATE_SQL = """
WITH q AS (SELECT DISTINCT business_id FROM filings
  WHERE (filing_type = 'dissolution' AND (
          (json_valid(filing_json) AND json_type(filing_json, '$.filing.dissolution.dissolutionType') = 'VARCHAR'
           AND json_extract_string(filing_json, '$.filing.dissolution.dissolutionType') IN ('voluntary', 'administrative'))
          OR filing_json IS NULL OR NOT json_valid(filing_json)
          OR coalesce(json_type(filing_json, '$.filing.dissolution'), 'NULL') = 'NULL'))
     OR filing_type = 'voluntaryDissolution')
SELECT b.id AS business_id,
  CASE WHEN b.dissolution_date IS NULL THEN 'ACTIVE' WHEN q.business_id IS NOT NULL THEN 'HISTORICAL' END AS new_state
FROM businesses b LEFT JOIN q ON q.business_id = b.id WHERE b.state IS NULL
"""

BACKFILL_AR_YEAR_SQL = """
WITH f AS (SELECT * FROM filings WHERE filing_type = 'annualReport' AND meta_data IS NOT NULL AND json_valid(meta_data)
           AND coalesce(json_type(meta_data, '$.annualReport.annualReportFilingYear'), 'NULL') = 'NULL')
SELECT id AS filing_id, source,
  CASE WHEN json_type(meta_data, '$.annualReport.annualReportDate') = 'VARCHAR'
        AND regexp_matches(json_extract_string(meta_data, '$.annualReport.annualReportDate'), '^\\d{4}-\\d{2}-\\d{2}$')
       THEN year(TRY_CAST(json_extract_string(meta_data, '$.annualReport.annualReportDate') AS DATE)) END AS ar_filing_year
FROM f WHERE source = 'LEGACY'
UNION ALL
SELECT f.id, f.source, v.last_ar_year FROM f
JOIN (SELECT DISTINCT id, transaction_id, last_ar_year FROM business_versions) v
  ON v.id = f.business_id AND v.transaction_id = f.transaction_id
WHERE f.source = 'NATIVE'
"""


BACKFILL_ALTERATION_META_SQL = """
WITH f AS (SELECT id, filing_json AS j FROM filings
           WHERE filing_type = 'alteration' AND status = 'COMPLETED' AND json_valid(filing_json)),
v AS (SELECT id,
        CASE WHEN json_type(j, '$.filing.business.legalType') = 'VARCHAR' THEN json_extract_string(j, '$.filing.business.legalType') END AS ft,
        CASE WHEN json_type(j, '$.filing.alteration.business.legalType') = 'VARCHAR' THEN json_extract_string(j, '$.filing.alteration.business.legalType') END AS tt,
        coalesce(json_type(j, '$.filing.alteration.nameRequest') = 'OBJECT', false) AS has_nr,
        CASE WHEN json_type(j, '$.filing.business.legalName') = 'VARCHAR' THEN json_extract_string(j, '$.filing.business.legalName') END AS fn,
        coalesce(CASE WHEN json_type(j, '$.filing.alteration.nameRequest.legalName') = 'VARCHAR' THEN json_extract_string(j, '$.filing.alteration.nameRequest.legalName') END,
                 substr(CASE WHEN json_type(j, '$.filing.business.identifier') = 'VARCHAR' THEN json_extract_string(j, '$.filing.business.identifier') END, 3) || ' B.C. LTD.') AS tn
      FROM f)
SELECT id AS filing_id, ['alteration'] AS legal_filings,
  CASE WHEN coalesce(ft, '') <> '' AND coalesce(tt, '') <> '' THEN ft END AS from_legal_type,
  CASE WHEN coalesce(ft, '') <> '' AND coalesce(tt, '') <> '' THEN tt END AS to_legal_type,
  CASE WHEN has_nr AND fn IS DISTINCT FROM tn THEN fn END AS from_legal_name,
  CASE WHEN has_nr AND fn IS DISTINCT FROM tn THEN tn END AS to_legal_name
FROM v
"""
