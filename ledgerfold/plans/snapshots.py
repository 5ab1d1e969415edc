"""Moving registry data between environments: import, export subsets, purge.

The subset of a set of businesses is its foreign-key closure over current
and version tables, computed with semi-joins; import and purge are
anti-joins plus unions written as new snapshots.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.operators.versions import current
from ledgerfold.sources.sinks import write_snapshot
from ledgerfold.sources.tables import Tables, schema_of

IMPORT_COLUMNS = ("id", "identifier", "legal_name", "legal_type", "state", "last_ar_year")
CLOSURE_TABLES = ("businesses", "business_versions", "filings", "party_role_versions", "parties", "address_versions",
                  "share_class_versions")
VERSIONED = {"business_versions", "party_role_versions", "address_versions", "share_class_versions"}


def import_snapshot(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Incoming rows replace existing rows with the same id; other existing rows are kept, with all columns."""
    inc = incoming.select(*existing.columns)
    return inc.unionByName(existing.join(inc.select("id"), "id", "left_anti"))


def cooperative_versions_as_incoming(business_versions: DataFrame) -> DataFrame:
    """Current cooperative rows of the version table, shaped as an incoming businesses snapshot."""
    return current(business_versions).where(F.col("legal_type") == "CP").drop(
        "transaction_id", "end_transaction_id", "operation_type")


def read_incoming_csv(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one incoming table exported as CSV, with the table's fixed schema."""
    return spark.read.schema(schema_of(table)).option("header", True).csv(os.path.join(folder, table))


def _chosen(businesses: DataFrame, identifiers: Sequence[str] | None) -> DataFrame:
    if identifiers is None:
        chosen = businesses.where(F.col("legal_type") == "CP")
    else:
        chosen = businesses.where(F.col("identifier").isin(*identifiers))
    return chosen.select(F.col("id").alias("business_id")).distinct()


def business_closure(t: dict[str, DataFrame], identifiers: Sequence[str] | None = None) -> dict[str, DataFrame]:
    """Keys (``row_id``, ``transaction_id``) of every row in the closure, per table."""
    chosen = _chosen(t["businesses"], identifiers)
    ids = chosen.withColumnRenamed("business_id", "id")

    def keys(df: DataFrame, versioned: bool) -> DataFrame:
        txn = F.col("transaction_id") if versioned else F.lit(None).cast("bigint")
        return df.select(F.col("id").alias("row_id"), txn.alias("transaction_id")).distinct()

    businesses = t["businesses"].join(ids, "id", "left_semi")
    versions = t["business_versions"].join(ids, "id", "left_semi")
    filings = t["filings"].join(chosen, "business_id", "left_semi")
    filing_ids = filings.select(F.col("id").alias("filing_id"))
    roles = (t["party_role_versions"].join(chosen, "business_id", "left_semi")
             .unionByName(t["party_role_versions"].join(filing_ids, "filing_id", "left_semi")))
    party_ids = roles.select(F.col("party_id").alias("id")).distinct()
    parties = t["parties"].join(party_ids, "id", "left_semi")
    party_addr = (parties.select(F.explode(F.array_compact(F.array("delivery_address_id", "mailing_address_id")))
                                 .alias("id")).distinct())
    addresses = (t["address_versions"].join(chosen, "business_id", "left_semi")
                 .unionByName(t["address_versions"].join(party_addr, "id", "left_semi")))
    shares = t["share_class_versions"].join(chosen, "business_id", "left_semi")
    return {
        "businesses": keys(businesses, False), "business_versions": keys(versions, True),
        "filings": keys(filings, False), "party_role_versions": keys(roles, True), "parties": keys(parties, False),
        "address_versions": keys(addresses, True), "share_class_versions": keys(shares, True),
    }


def export_business_subset(t: dict[str, DataFrame], identifiers: Sequence[str] | None = None) -> DataFrame:
    closure = business_closure(t, identifiers)
    out = None
    for name in CLOSURE_TABLES:
        part = closure[name].select(F.lit(name).alias("table_name"), "row_id", "transaction_id")
        out = part if out is None else out.unionByName(part)
    return out


def _matching(table: DataFrame, keys: DataFrame, versioned: bool) -> DataFrame:
    if versioned:
        k = keys.select(F.col("row_id").alias("id"), "transaction_id")
        return table.join(k, ["id", "transaction_id"], "left_semi")
    return table.join(keys.select(F.col("row_id").alias("id")), "id", "left_semi")


def purge_businesses(t: dict[str, DataFrame], identifiers: Sequence[str] | None = None) -> DataFrame:
    """Rows each table loses when the chosen businesses and their dependents are removed."""
    closure = business_closure(t, identifiers)
    out = None
    for name in CLOSURE_TABLES:
        on = ["id", "transaction_id"] if name in VERSIONED else ["id"]
        keys = closure[name].withColumnRenamed("row_id", "id").select(*on).withColumn("__hit", F.lit(True))
        counts = t[name].select(*on).join(keys, on, "left").agg(
            F.count("*").alias("rows_before"), F.count_if(F.col("__hit").isNotNull()).alias("rows_removed"))
        part = counts.select(F.lit(name).alias("table_name"), "rows_before", "rows_removed",
                             (F.col("rows_before") - F.col("rows_removed")).alias("rows_after"))
        out = part if out is None else out.unionByName(part)
    return out


def purged_tables(t: dict[str, DataFrame], identifiers: Sequence[str] | None = None) -> dict[str, DataFrame]:
    """Each table without the closure's rows."""
    closure = business_closure(t, identifiers)
    out = {}
    for name in CLOSURE_TABLES:
        if name in VERSIONED:
            k = closure[name].select(F.col("row_id").alias("id"), "transaction_id")
            out[name] = t[name].join(k, ["id", "transaction_id"], "left_anti")
        else:
            out[name] = t[name].join(closure[name].select(F.col("row_id").alias("id")), "id", "left_anti")
    return out


def load_closure_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    tables = Tables(spark, data_dir)
    return {name: getattr(tables, name) for name in CLOSURE_TABLES}


def run_export_business_subset_job(spark: SparkSession, data_dir: str, out_dir: str,
                                   identifiers: Sequence[str] | None = None) -> None:
    """Write one CSV folder per table holding the subset's rows."""
    t = load_closure_tables(spark, data_dir)
    closure = business_closure(t, identifiers)
    for name in CLOSURE_TABLES:
        rows = _matching(t[name], closure[name], name in VERSIONED)
        flat = rows.select(*[F.to_json(F.col(c)).alias(c) if dict(rows.dtypes)[c].startswith(("array", "struct"))
                             else F.col(c) for c in rows.columns])
        flat.write.mode("overwrite").option("header", True).csv(os.path.join(out_dir, name))


def run_purge_businesses_job(spark: SparkSession, data_dir: str, out_dir: str,
                             identifiers: Sequence[str] | None = None) -> DataFrame:
    """Write every table without the purged rows as a new snapshot; return the per-table report."""
    t = load_closure_tables(spark, data_dir)
    for name, df in purged_tables(t, identifiers).items():
        write_snapshot(df, os.path.join(out_dir, name))
    return purge_businesses(t, identifiers)


def run_import_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    merged = import_snapshot(t.businesses, cooperative_versions_as_incoming(t.business_versions))
    return merged.select(*IMPORT_COLUMNS)


def run_export_business_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_business_subset(load_closure_tables(spark, data_dir))


def run_purge_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return purge_businesses(load_closure_tables(spark, data_dir))


IMPORT_SNAPSHOT_SQL = """
WITH inc AS (SELECT id, identifier, legal_name, legal_type, state, last_ar_year FROM business_versions
             WHERE end_transaction_id IS NULL AND operation_type <> 2 AND legal_type = 'CP')
SELECT * FROM inc
UNION ALL SELECT id, identifier, legal_name, legal_type, state, last_ar_year FROM businesses WHERE id NOT IN (SELECT id FROM inc)
"""

_CLOSURE_SQL = """
WITH c AS (SELECT id FROM businesses WHERE legal_type = 'CP'),
f AS (SELECT id FROM filings WHERE business_id IN (SELECT id FROM c)),
r AS (SELECT * FROM party_role_versions WHERE business_id IN (SELECT id FROM c) OR filing_id IN (SELECT id FROM f)),
p AS (SELECT * FROM parties WHERE id IN (SELECT party_id FROM r)),
a AS (SELECT * FROM address_versions WHERE business_id IN (SELECT id FROM c)
      OR id IN (SELECT delivery_address_id FROM p) OR id IN (SELECT mailing_address_id FROM p)),
k AS (
  SELECT DISTINCT 'businesses' AS table_name, id AS row_id, CAST(NULL AS BIGINT) AS transaction_id FROM c
  UNION ALL SELECT DISTINCT 'business_versions', id, transaction_id FROM business_versions WHERE id IN (SELECT id FROM c)
  UNION ALL SELECT DISTINCT 'filings', id, NULL FROM f
  UNION ALL SELECT DISTINCT 'party_role_versions', id, transaction_id FROM r
  UNION ALL SELECT DISTINCT 'parties', id, NULL FROM p
  UNION ALL SELECT DISTINCT 'address_versions', id, transaction_id FROM a
  UNION ALL SELECT DISTINCT 'share_class_versions', id, transaction_id FROM share_class_versions WHERE business_id IN (SELECT id FROM c))
"""

EXPORT_BUSINESS_SUBSET_SQL = _CLOSURE_SQL + "SELECT * FROM k"

PURGE_BUSINESSES_SQL = _CLOSURE_SQL + """
, t AS (
  SELECT 'businesses' AS table_name, id, CAST(NULL AS BIGINT) AS transaction_id FROM businesses
  UNION ALL SELECT 'business_versions', id, transaction_id FROM business_versions
  UNION ALL SELECT 'filings', id, NULL FROM filings
  UNION ALL SELECT 'party_role_versions', id, transaction_id FROM party_role_versions
  UNION ALL SELECT 'parties', id, NULL FROM parties
  UNION ALL SELECT 'address_versions', id, transaction_id FROM address_versions
  UNION ALL SELECT 'share_class_versions', id, transaction_id FROM share_class_versions)
SELECT t.table_name, count(*) AS rows_before,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM k WHERE k.table_name = t.table_name AND k.row_id = t.id
                                 AND k.transaction_id IS NOT DISTINCT FROM t.transaction_id)) AS rows_removed,
  count(*) - count(*) FILTER (WHERE EXISTS (SELECT 1 FROM k WHERE k.table_name = t.table_name AND k.row_id = t.id
                                 AND k.transaction_id IS NOT DISTINCT FROM t.transaction_id)) AS rows_after
FROM t GROUP BY t.table_name
"""
