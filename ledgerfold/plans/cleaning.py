"""Whole-table cleaning jobs: identifiers, names, countries, industry codes, tax numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.functions.codes import country_code, country_name
from ledgerfold.functions.names import party_name_key, user_display_name
from ledgerfold.operators.versions import current
from ledgerfold.sources.tables import Tables


def audit_identifiers(businesses: DataFrame) -> DataFrame:
    """Registry identifier format check and the key the legacy registry uses."""
    ident = F.col("identifier")
    n = F.length(ident)
    digits = ident.substr(n - 6, F.lit(7))
    prefix = ident.substr(F.lit(1), n - 7)
    number = F.trim(digits).try_cast("bigint")
    valid = F.coalesce(
        ident.startswith("NR")
        | ((n >= 9) & number.isNotNull() & (number != 0) & prefix.isin("CP", "XCP", "BC", "FM")),
        F.lit(False))
    legacy_key = F.when(valid & ident.startswith("BC"), ident.substr(F.lit(3), n)).when(valid, ident)
    return businesses.select(F.col("id").alias("business_id"), "identifier", valid.alias("valid"),
                             legacy_key.alias("legacy_key"))


def normalize_parties(parties: DataFrame) -> DataFrame:
    """Upper-cased names as stored by the filer, and the name key used for matching."""
    return parties.select(
        F.col("id").alias("party_id"), F.upper("first_name").alias("first_name"),
        F.upper("middle_initial").alias("middle_initial"), F.upper("last_name").alias("last_name"),
        F.upper("organization_name").alias("organization_name"),
        party_name_key(F.col("first_name"), F.col("middle_initial"), F.col("last_name"),
                       F.col("organization_name")).alias("name_key"))


def normalize_addresses(address_versions: DataFrame) -> DataFrame:
    """Free-text countries of current addresses resolved to ISO-2 code and name."""
    code = country_code(F.col("country"))
    return current(address_versions).select(
        F.col("id").alias("address_id"), "country", code.alias("country_code"),
        country_name(code).alias("country_name"), code.isNotNull().alias("resolved"))


def user_display_names(users: DataFrame) -> DataFrame:
    return users.select(F.col("id").alias("user_id"),
                        user_display_name(F.col("username"), F.col("firstname"), F.col("lastname"))
                        .alias("display_name"))


def clean_industry_codes(businesses: DataFrame) -> DataFrame:
    """Strip embedded industry-code tags and null out placeholder codes."""
    c, t = F.col("naics_code"), F.col("naics_description")
    nonempty = c.isNotNull() & (c != "")
    six = c.rlike(r"^[0-9]{6}$")
    placeholder = c.isin("N/A", "0000")
    t1 = (F.when(nonempty & six, F.trim(F.regexp_replace(t, r"\s*\[NAICS-[0-9]{6}\]", "")))
          .when(nonempty & ~placeholder, F.concat(t, F.lit(" (NAICS - "), c, F.lit(")")))
          .otherwise(t))
    c1 = F.when(nonempty & ~placeholder, c)
    t2 = F.when(t1.isNotNull() & (t1 != ""), F.trim(F.regexp_replace(t1, r"\s*\[NAICS-N/A\]", ""))).otherwise(t1)
    return (businesses.where(c.isNotNull() | t.isNotNull())
            .select(F.col("id").alias("business_id"), c1.alias("naics_code"), t2.alias("naics_description")))


def assign_business_numbers(businesses: DataFrame) -> DataFrame:
    """Split a 15-character business number into number, program and reference, and rebuild it."""
    tax = F.col("tax_id")
    n = F.length(tax)
    first9 = tax.substr(1, 9)
    bn9 = F.when(n.isin(9, 15) & first9.rlike(r"^[0-9]{9}$"), first9)
    program = F.when(n == 15, tax.substr(10, 2))
    ref_text = tax.substr(12, 4)
    reference = F.when((n == 15) & ref_text.rlike(r"^[0-9]{4}$"), ref_text.cast("int"))
    bn15 = F.when(bn9.isNotNull() & program.isNotNull() & reference.isNotNull(),
                  F.concat(bn9, program, F.lpad(reference.cast("string"), 4, "0")))
    return businesses.where(tax.isNotNull()).select(
        F.col("id").alias("business_id"), bn9.alias("bn9"), program.alias("program"), reference.alias("reference"),
        bn15.alias("bn15"), F.coalesce(bn15 == tax, F.lit(False)).alias("valid_bn15"))


def run_audit_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_identifiers(Tables(spark, data_dir).businesses)


def run_normalize_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_parties(Tables(spark, data_dir).parties)


def run_normalize_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_addresses(Tables(spark, data_dir).address_versions)


def run_user_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_display_names(Tables(spark, data_dir).users)


def run_clean_industry_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_industry_codes(Tables(spark, data_dir).businesses)


def run_assign_business_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_business_numbers(Tables(spark, data_dir).businesses)


AUDIT_IDENTIFIERS_SQL = """
WITH b AS (SELECT id, identifier, length(identifier) AS n,
                  TRY_CAST(trim(right(identifier, 7)) AS BIGINT) AS num,
                  left(identifier, length(identifier) - 7) AS prefix FROM businesses),
v AS (SELECT *, coalesce(starts_with(identifier, 'NR')
         OR (n >= 9 AND num IS NOT NULL AND num <> 0 AND prefix IN ('CP', 'XCP', 'BC', 'FM')), false) AS valid FROM b)
SELECT id AS business_id, identifier, valid,
  CASE WHEN valid AND starts_with(identifier, 'BC') THEN substr(identifier, 3) WHEN valid THEN identifier END AS legacy_key
FROM v
"""

NORMALIZE_PARTIES_SQL = """
SELECT id AS party_id, upper(first_name) AS first_name, upper(middle_initial) AS middle_initial,
  upper(last_name) AS last_name, upper(organization_name) AS organization_name,
  CASE WHEN coalesce(trim(organization_name), '') <> '' THEN upper(trim(organization_name))
       ELSE nullif(concat_ws(' ', nullif(upper(trim(first_name)), ''), nullif(upper(trim(middle_initial)), ''),
                             nullif(upper(trim(last_name)), '')), '') END AS name_key
FROM parties
"""

NORMALIZE_ADDRESSES_SQL = """
WITH c(term, code, name) AS (VALUES ('ca', 'CA', 'Canada'), ('canada', 'CA', 'Canada'), ('can', 'CA', 'Canada'),
  ('us', 'US', 'United States'), ('united states', 'US', 'United States'), ('usa', 'US', 'United States'),
  ('gb', 'GB', 'United Kingdom'), ('united kingdom', 'GB', 'United Kingdom'), ('gbr', 'GB', 'United Kingdom'),
  ('in', 'IN', 'India'), ('india', 'IN', 'India'), ('ind', 'IN', 'India'),
  ('cn', 'CN', 'China'), ('china', 'CN', 'China'), ('chn', 'CN', 'China'))
SELECT a.id AS address_id, a.country, c.code AS country_code, c.name AS country_name, c.code IS NOT NULL AS resolved
FROM address_versions a LEFT JOIN c ON lower(trim(a.country)) = c.term
WHERE a.end_transaction_id IS NULL AND a.operation_type <> 2
"""

USER_DISPLAY_NAMES_SQL = """
SELECT id AS user_id,
  CASE WHEN coalesce(firstname, '') <> '' OR coalesce(lastname, '') <> ''
       THEN trim(concat_ws(' ', nullif(firstname, ''), nullif(lastname, '')))
       WHEN starts_with(username, 'idir') THEN substr(username, 6)
       WHEN ends_with(username, 'idir') THEN substr(username, 1, length(username) - 5)
       WHEN starts_with(username, 'bcsc') THEN NULL
       ELSE nullif(username, '') END AS display_name
FROM users
"""

CLEAN_INDUSTRY_CODES_SQL = r"""
WITH b AS (SELECT id, naics_code AS c, naics_description AS t FROM businesses
           WHERE naics_code IS NOT NULL OR naics_description IS NOT NULL),
s AS (SELECT id,
  CASE WHEN coalesce(c, '') <> '' AND c NOT IN ('N/A', '0000') THEN c END AS c1,
  CASE WHEN coalesce(c, '') <> '' AND regexp_matches(c, '^[0-9]{6}$')
         THEN trim(regexp_replace(t, '\s*\[NAICS-[0-9]{6}\]', '', 'g'))
       WHEN coalesce(c, '') <> '' AND c NOT IN ('N/A', '0000') THEN t || ' (NAICS - ' || c || ')'
       ELSE t END AS t1
  FROM b)
SELECT id AS business_id, c1 AS naics_code,
  CASE WHEN coalesce(t1, '') <> '' THEN trim(regexp_replace(t1, '\s*\[NAICS-N/A\]', '', 'g')) ELSE t1 END
    AS naics_description
FROM s
"""

ASSIGN_BUSINESS_NUMBERS_SQL = """
WITH b AS (SELECT id, tax_id,
  CASE WHEN length(tax_id) IN (9, 15) AND regexp_matches(substr(tax_id, 1, 9), '^[0-9]{9}$') THEN substr(tax_id, 1, 9) END AS bn9,
  CASE WHEN length(tax_id) = 15 THEN substr(tax_id, 10, 2) END AS program,
  CASE WHEN length(tax_id) = 15 AND regexp_matches(substr(tax_id, 12, 4), '^[0-9]{4}$') THEN CAST(substr(tax_id, 12, 4) AS INTEGER) END AS reference
  FROM businesses WHERE tax_id IS NOT NULL),
c AS (SELECT *, CASE WHEN bn9 IS NOT NULL AND program IS NOT NULL AND reference IS NOT NULL
                     THEN bn9 || program || lpad(CAST(reference AS VARCHAR), 4, '0') END AS bn15 FROM b)
SELECT id AS business_id, bn9, program, reference, bn15, coalesce(bn15 = tax_id, false) AS valid_bn15 FROM c
"""
