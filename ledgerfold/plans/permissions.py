"""Which filings each business may receive, by submitter role, state and legal type, and the
submissions that broke those rules (an administrative freeze blocks everything)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.functions.rules import STAFF_SUBMITTER_ROLES, allowed_filing_table
from ledgerfold.operators.versions import txn_levels, visible_at
from ledgerfold.sources.tables import Tables


def allowed_filings(businesses: DataFrame, filings: DataFrame, business_versions: DataFrame) -> DataFrame:
    """Rows of kind ALLOWED (business, role, filing type, sub type) and VIOLATION (a submitted filing of
    a type its business could not receive from that submitter, or any filing on a frozen business).

    What a business may receive now follows from its current row; a past filing is judged by the
    business as it stood just before the filing's transaction. Filings not yet applied meet the current
    row. Filings that found no earlier business (they created it, or came with its migration) break no rule.

    The permission matrix is a fixed list of a few hundred rows, so it is broadcast.
    """
    rules = F.broadcast(allowed_filing_table(businesses.sparkSession))
    b = businesses.select(F.col("id").alias("business_id"), "state", "legal_type",
                          F.coalesce("admin_freeze", F.lit(False)).alias("frozen"))
    allowed = (b.where(~F.col("frozen")).join(rules, ["state", "legal_type"])
               .select(F.lit("ALLOWED").alias("kind"), "business_id", "role", "filing_type", "sub_type",
                       F.lit(None).cast("bigint").alias("filing_id")))
    roles = F.split(F.coalesce(F.lower("submitter_roles"), F.lit("")), ",")
    role = F.when(F.exists(roles, lambda r: F.trim(r).isin(*STAFF_SUBMITTER_ROLES)), "staff").otherwise("user")
    submitted = (filings.where(~F.col("filing_type").isin("epoch"))
                 .select(F.col("id").alias("filing_id"), "business_id", "filing_type", role.alias("role"), "transaction_id"))
    versions = business_versions.select(
        F.col("id").alias("business_id"), "transaction_id", "end_transaction_id", "operation_type", "state", "legal_type",
        F.coalesce("admin_freeze", F.lit(False)).alias("frozen"))
    probes = submitted.where(F.col("transaction_id") > 0).select(
        "filing_id", "business_id", (F.col("transaction_id") - 1).alias("before"))
    levels = txn_levels((filings, "transaction_id"), (business_versions, "transaction_id"))
    earlier = (visible_at(probes, versions, ["business_id"], "before", levels).groupBy("filing_id")
               .agg(F.max(F.struct("version_txn", "state", "legal_type", "frozen")).alias("v"))
               .select("filing_id", "v.state", "v.legal_type", "v.frozen"))
    judged = submitted.join(earlier, "filing_id").unionByName(
        submitted.where(F.col("transaction_id").isNull()).join(b, "business_id"))
    permitted = rules.select("role", "state", "legal_type", "filing_type").distinct().withColumn("ok", F.lit(True))
    violations = (judged.join(permitted, ["role", "state", "legal_type", "filing_type"], "left")
                  .where(F.col("frozen") | F.col("ok").isNull())
                  .select(F.lit("VIOLATION").alias("kind"), "business_id", "role", "filing_type",
                          F.lit(None).cast("string").alias("sub_type"), "filing_id"))
    return allowed.unionByName(violations)


def run_allowed_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return allowed_filings(t.businesses, t.filings, t.business_versions)
