"""Checks of the whole registry after an import, a purge, a replay or a migration."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerfold.functions.names import party_name_key
from ledgerfold.operators.versions import DELETE, current
from ledgerfold.plans.structures import replay_ledger
from ledgerfold.sources.tables import Tables

CHILD_VERSIONS = ("party_role_versions", "address_versions", "share_class_versions")
#: Columns that name a row of another table: table, column, target. Every target is found by its id.
REFERENCES = (
    ("filings", "business_id", "businesses"), *((t, "business_id", "businesses") for t in CHILD_VERSIONS),
    ("filings", "parent_filing_id", "filings"), ("businesses", "state_filing_id", "filings"), ("party_role_versions", "filing_id", "filings"),
    ("filings", "submitter_id", "users"), ("party_role_versions", "party_id", "parties"),
    ("parties", "delivery_address_id", "address_versions"), ("parties", "mailing_address_id", "address_versions"),
)


def integrity_findings(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, rule, id) of every row at fault.

    DANGLING: a reference names no row of its target. OVERLAP: a version lasts
    beyond the start of the next one of the same id. References are counted per
    value before they meet their target, so a value that a large part of a table
    shares costs one row; only values without a target are joined back.
    """
    def finding(table: str, column: str, rule: str, rows: DataFrame) -> DataFrame:
        return rows.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(rule).alias("rule"), "id")

    found = []
    for table, column, target in REFERENCES:
        named = tables[table].where(F.col(column).isNotNull()).select(F.col(column).alias("named"), "id")
        missing = named.select("named").distinct().join(tables[target].select(F.col("id").alias("named")), "named", "left_anti")
        found.append(finding(table, column, "DANGLING", named.join(missing, "named")))
    later = F.lead("transaction_id").over(Window.partitionBy("id").orderBy("transaction_id"))
    for table in ("business_versions", *CHILD_VERSIONS):
        spans = tables[table].groupBy("id", "transaction_id").agg(
            F.count(F.when(F.col("operation_type") != DELETE, 1)).alias("live"),
            F.count(F.when((F.col("operation_type") != DELETE) & F.col("end_transaction_id").isNull(), 1)).alias("unended"),
            F.collect_list(F.when(F.col("operation_type") != DELETE, F.col("end_transaction_id"))).alias("ends"))
        spans = spans.withColumn("next", later).where(F.col("next").isNotNull())
        over = F.col("unended") + F.size(F.filter("ends", lambda e: e > F.col("next")))
        found.append(finding(table, "end_transaction_id", "OVERLAP", spans.select("id", F.explode(F.array_repeat(F.lit(0), over.cast("int"))))))
    return reduce(DataFrame.unionAll, found)


def registry_integrity_audit(findings: DataFrame) -> DataFrame:
    """Number of faulty rows and the smallest id of one, for each table, column and rule that is broken."""
    return findings.groupBy("table_name", "column_name", "rule").agg(F.count("*").alias("violations"), F.min("id").alias("first_id"))


def _comparable(column: Column) -> Column:
    """Trimmed and upper-cased; blank equals null."""
    text = F.upper(F.trim(column.cast("string")))
    return F.when(text != "", text)


def stored_elements(businesses: DataFrame, address_versions: DataFrame, party_role_versions: DataFrame, parties: DataFrame,
                    share_class_versions: DataFrame) -> DataFrame:
    """(business_id, kind, element, value) of what the registry's tables hold now, named as in a replay of the ledger."""
    def rows(table: DataFrame, kind: str, element: Column, value: Column) -> DataFrame:
        return table.where("business_id is not null").select("business_id", F.lit(kind).alias("kind"), element.alias("element"), value.cast("string").alias("value"))

    names = parties.select(F.col("id").alias("party_id"), party_name_key(*map(F.col, ("first_name", "middle_initial", "last_name", "organization_name"))).alias("name"))
    roles = current(party_role_versions).where("cessation_date is null").join(names, "party_id")
    fields = businesses.select(F.col("id").alias("business_id"), F.inline(F.array(*(F.struct(F.lit(c).alias("field"), F.col(c).alias("held")) for c in ("legal_name", "state")))))
    office = F.concat("office_type", F.lit("/"), "address_type", F.lit("Address"))
    return (rows(current(address_versions), "ADDRESS", office, F.col("street")).union(rows(roles, "PARTY", F.col("name"), F.lit(None)))
            .union(rows(current(share_class_versions), "CLASS", F.col("name"), F.col("max_shares")))
            .union(rows(fields, "BUSINESS", F.col("field"), F.col("held"))))


def ledger_drift(ledger: DataFrame, stored: DataFrame, businesses: DataFrame) -> DataFrame:
    """Elements on which the stored registry and its completed filings disagree.

    MISSING: only the ledger has it. EXTRA: only the registry has it. DIFFERS: no
    value of one side occurs on the other. Of a business's own fields, only those
    that the ledger states are compared. Translations are left out.
    """
    known = businesses.select(F.col("id").alias("business_id"))
    sides = ledger.where("to_filing_id is null and kind != 'ALIAS'").where("kind != 'BUSINESS' or element in ('legal_name', 'state')").select(
        "business_id", "kind", "element", "value", F.lit(True).alias("in_ledger")).union(stored.select("*", F.lit(False)))
    sides = sides.select("business_id", "kind", _comparable(F.col("element")).alias("element"), F.when(F.col("kind") != "PARTY", _comparable(F.col("value"))).alias("value"), "in_ledger")
    values = sides.where("element is not null").groupBy("business_id", "kind", "element", "value").agg(
        F.max("in_ledger").alias("ledger"), F.max(~F.col("in_ledger")).alias("stored"))
    compared = values.groupBy("business_id", "kind", "element").agg(
        F.max("ledger").alias("ledger"), F.max("stored").alias("stored"), F.max(F.col("ledger") & F.col("stored")).alias("agrees"))
    problem = F.when(~F.col("stored"), "MISSING").when(~F.col("ledger"), "EXTRA").otherwise("DIFFERS")
    return (compared.where("not agrees and (ledger or kind != 'BUSINESS')").join(known, "business_id", "left_semi")
            .select("business_id", "kind", "element", problem.alias("problem")))


def run_registry_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broken references and overlapping versions in all tables of the registry."""
    t = Tables(spark, data_dir)
    names = ("businesses", "business_versions", "filings", "parties", "users", *CHILD_VERSIONS)
    return registry_integrity_audit(integrity_findings({n: getattr(t, n) for n in names}))


def run_ledger_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the stored registry departs from what its completed filings say."""
    t = Tables(spark, data_dir)
    stored = stored_elements(t.businesses, t.address_versions, t.party_role_versions, t.parties, t.share_class_versions)
    return ledger_drift(replay_ledger(t.filings), stored, t.businesses)


REGISTRY_INTEGRITY_AUDIT_SQL = " UNION ALL ".join([
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, 'DANGLING' AS rule, count(*) AS violations, min(id) AS first_id
    FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {target}) HAVING count(*) > 0""" for table, column, target in REFERENCES
] + [
    f"""SELECT '{table}', 'end_transaction_id', 'OVERLAP', count(*), min(v.id) FROM (
      SELECT *, (SELECT min(n.transaction_id) FROM {table} n WHERE n.id = o.id AND n.transaction_id > o.transaction_id) AS later FROM {table} o) v
    WHERE operation_type != 2 AND later IS NOT NULL AND (end_transaction_id IS NULL OR end_transaction_id > later) HAVING count(*) > 0"""
    for table in ("business_versions", *CHILD_VERSIONS)
])
