"""Point-in-time reads of the versioned tables.

Probes are completed filings with their transaction id ``T``. Visibility at
``T`` is an interval-stabbing join (``operators.intervals``) keyed by the
business, so a business with a long history costs time proportional to its
versions and probes, never their product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.functions.calendar import utc_date
from ledgerfold.functions.names import is_blank
from ledgerfold.operators.intervals import nearest
from ledgerfold.operators.versions import DELETE, current, txn_levels, visible_at
from ledgerfold.sources.tables import Tables


def txn_probes(filings: DataFrame) -> DataFrame:
    """(filing_id, business_id, T) for every filing that carries a transaction."""
    return filings.where(F.col("transaction_id").isNotNull()).select(
        F.col("id").alias("filing_id"), "business_id", F.col("transaction_id").alias("T"))


def _levels(probes: DataFrame, versions: DataFrame) -> int:
    return txn_levels((probes, "T"), (versions, "transaction_id"))


def snapshot_as_of(filings: DataFrame, business_versions: DataFrame, levels: int | None = None) -> DataFrame:
    """The business row as it stood at each completed filing's transaction."""
    probes = txn_probes(filings)
    versions = business_versions.withColumnRenamed("id", "business_id").select(
        "business_id", "transaction_id", "end_transaction_id", "operation_type",
        "legal_name", "legal_type", "state", "last_ar_date")
    levels = levels or _levels(probes, versions)
    best = (visible_at(probes, versions, ["business_id"], "T", levels)
            .groupBy("filing_id")
            .agg(F.max(F.struct("version_txn", "legal_name", "legal_type", "state", "last_ar_date")).alias("v")))
    return (probes.join(best, "filing_id", "left")
            .select("filing_id", "business_id", F.col("v.version_txn").alias("version_txn"),
                    F.col("v.legal_name").alias("legal_name"), F.col("v.legal_type").alias("legal_type"),
                    F.col("v.state").alias("state"), F.col("v.last_ar_date").alias("last_ar_date")))


def offices_as_of(filings: DataFrame, address_versions: DataFrame, levels: int | None = None) -> DataFrame:
    """Office addresses of the business as they stood at each completed filing's transaction."""
    probes = txn_probes(filings)
    offices = address_versions.where(F.col("business_id").isNotNull() & F.col("office_id").isNotNull()
                                     & F.col("office_type").isNotNull()).select(
        "business_id", F.col("id").alias("address_id"), "office_type", "address_type", "street", "city", "region",
        "country", "postal_code", "transaction_id", "end_transaction_id", "operation_type")
    levels = levels or _levels(probes, offices)
    payload = F.struct("version_txn", "address_id", "street", "city", "region", "country", "postal_code")
    best = (visible_at(probes, offices, ["business_id"], "T", levels)
            .groupBy("filing_id", "office_type", "address_type").agg(F.max(payload).alias("v")))
    return best.select("filing_id", "office_type", "address_type", *[F.col(f"v.{c}").alias(c) for c in (
        "address_id", "street", "city", "region", "country", "postal_code")])


def parties_as_of(
    filings: DataFrame,
    party_role_versions: DataFrame,
    parties: DataFrame,
    address_versions: DataFrame,
    levels: int | None = None,
) -> DataFrame:
    """Unceased parties at each completed filing's transaction, roles merged, addresses as of then."""
    probes = txn_probes(filings)
    roles = party_role_versions.where(F.col("business_id").isNotNull()).select(
        "business_id", "party_id", "role", "cessation_date", "transaction_id", "end_transaction_id", "operation_type")
    levels = levels or txn_levels((probes, "T"), (roles, "transaction_id"), (address_versions, "transaction_id"))
    visible = (visible_at(probes, roles, ["business_id"], "T", levels)
               .where(F.col("cessation_date").isNull())
               .groupBy("filing_id", "T", "party_id")
               .agg(F.array_sort(F.collect_set("role")).alias("roles")))
    p = parties.select(F.col("id").alias("party_id"), "party_type", "first_name", "last_name", "organization_name",
                       "delivery_address_id", "mailing_address_id")
    merged = visible.join(p, "party_id")
    addrs = address_versions.select(F.col("id").alias("address_id"), "postal_code", "transaction_id",
                                    "end_transaction_id", "operation_type")
    # Both addresses of a party are sought in one pass over the versions.
    kinds = F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_address_id").alias("address_id")) for kind in ("delivery", "mailing")))
    sought = merged.select("filing_id", "party_id", "T", F.inline(kinds)).where(F.col("address_id").isNotNull())
    found = visible_at(sought, addrs, ["address_id"], "T", levels).groupBy("filing_id", "party_id").agg(
        F.bool_or((F.col("kind") == "delivery") & ~is_blank(F.col("postal_code"))).alias("has_delivery"),
        F.bool_or(F.col("kind") == "mailing").alias("has_mailing"))
    return (merged.join(found, ["filing_id", "party_id"], "left")
            .select("filing_id", "party_id", "roles", "party_type", "first_name", "last_name", "organization_name",
                    F.when(F.col("has_delivery"), F.col("delivery_address_id")).alias("delivery_address_id"),
                    F.when(F.col("has_mailing"), F.col("mailing_address_id")).alias("mailing_address_id")))


def series_names(series) -> "F.Column":
    """Names of nested series ordered by priority then id (NULLs last)."""
    def cmp(a, b):
        def key_cmp(x, y):
            return (F.when(x.isNull() & y.isNull(), 0).when(x.isNull(), 1).when(y.isNull(), -1)
                    .when(x < y, -1).when(x > y, 1).otherwise(0))
        first = key_cmp(a["priority"], b["priority"])
        return F.when(first != 0, first).otherwise(key_cmp(a["id"], b["id"]))
    return F.transform(F.array_sort(F.coalesce(series, F.array()), cmp), lambda s: s["name"])


def shares_as_of(filings: DataFrame, share_class_versions: DataFrame, levels: int | None = None) -> DataFrame:
    """Share classes with their series as they stood at each completed filing's transaction."""
    probes = txn_probes(filings)
    classes = share_class_versions.select(
        "business_id", F.col("id").alias("class_id"), "name", "priority", "max_share_flag", "max_shares",
        "par_value", "currency", "series", "transaction_id", "end_transaction_id", "operation_type")
    levels = levels or _levels(probes, classes)
    payload = F.struct("version_txn", "name", "priority", "max_share_flag", "max_shares", "par_value", "currency",
                       "series")
    best = (visible_at(probes, classes, ["business_id"], "T", levels)
            .groupBy("filing_id", "class_id").agg(F.max_by(payload, "version_txn").alias("v")))
    return best.select("filing_id", "class_id", *[F.col(f"v.{c}").alias(c) for c in (
        "name", "priority", "max_share_flag", "max_shares", "par_value", "currency")],
        series_names(F.col("v.series")).alias("series_names"))


def adjacent_versions(filings: DataFrame, business_versions: DataFrame, levels: int | None = None) -> DataFrame:
    """Nearest non-deleted business versions strictly before and after each filing's transaction."""
    probes = txn_probes(filings)
    rows = (business_versions.where(F.col("operation_type") != DELETE)
            .select(F.col("id").alias("business_id"), "transaction_id", "legal_name"))
    levels = levels or _levels(probes, rows)
    payload = F.struct("transaction_id", "legal_name")
    before = nearest(probes, rows, ["business_id"], ["filing_id"], "T", "transaction_id", payload, levels,
                     direction="before", out="b")
    both = nearest(before, rows, ["business_id"], ["filing_id"], "T", "transaction_id", payload, levels,
                   direction="after", out="a")
    return both.select("filing_id", F.col("b.transaction_id").alias("before_txn"),
                       F.col("a.transaction_id").alias("after_txn"), F.col("b.legal_name").alias("before_name"),
                       F.col("a.legal_name").alias("after_name"))


def active_roles(party_role_versions: DataFrame, businesses: DataFrame, d: str = "2026-06-30") -> DataFrame:
    """Roles in force on day ``d`` by appointment and cessation dates (valid time, not transaction time)."""
    day = F.lit(d).cast("date")
    roles = current(party_role_versions).where(
        F.col("business_id").isNotNull() & (utc_date(F.col("appointment_date")) <= day)
        & (F.col("cessation_date").isNull() | (utc_date(F.col("cessation_date")) > day)))
    b = businesses.select(F.col("id").alias("business_id"), "legal_type")
    return roles.join(b, "business_id", "left").select(
        F.col("id").alias("role_id"), "business_id", "party_id", "role",
        F.coalesce((F.col("role") == "director") & (F.col("legal_type") == "CP"), F.lit(False))
        .alias("withhold_mailing"))


def name_changes(filings: DataFrame, business_versions: DataFrame) -> DataFrame:
    """Old and new legal name wherever a filing's transaction closed one version and opened another."""
    f = filings.where(F.col("transaction_id").isNotNull()).select(
        F.col("id").alias("filing_id"), "business_id", "filing_type", F.col("transaction_id").alias("T"))
    bv = business_versions.select(F.col("id").alias("business_id"), "transaction_id", "end_transaction_id",
                                  "legal_name")
    old = bv.select("business_id", F.col("end_transaction_id").alias("T"), F.col("legal_name").alias("old_name"))
    new = bv.select("business_id", F.col("transaction_id").alias("T"), F.col("legal_name").alias("new_name"))
    return (f.join(old, ["business_id", "T"]).join(new, ["business_id", "T"])
            .where(~F.col("old_name").eqNullSafe(F.col("new_name")))
            .select("filing_id", "business_id", "filing_type", "old_name", "new_name"))


def registry_as_of_date(filings: DataFrame, business_versions: DataFrame, at: str = "2024-01-01 00:00:00") -> DataFrame:
    """Every business as the registry recorded it at instant ``at``."""
    t = (filings.where(F.col("transaction_id").isNotNull() & (F.col("completion_date") <= F.lit(at).cast("timestamp")))
         .agg(F.max("transaction_id")).first()[0])
    if t is None:
        return business_versions.where(F.lit(False)).select(
            F.col("id").alias("business_id"), F.col("transaction_id").alias("version_txn"), "identifier",
            "legal_name", "legal_type", "state", "last_ar_year")
    visible = business_versions.where(
        (F.col("transaction_id") <= t) & (F.col("operation_type") != DELETE)
        & (F.col("end_transaction_id").isNull() | (F.col("end_transaction_id") > t)))
    best = visible.groupBy("id").agg(F.max(F.struct("transaction_id", "identifier", "legal_name", "legal_type",
                                                    "state", "last_ar_year")).alias("v"))
    return best.select(F.col("id").alias("business_id"), F.col("v.transaction_id").alias("version_txn"),
                       *[F.col(f"v.{c}").alias(c) for c in ("identifier", "legal_name", "legal_type", "state",
                                                             "last_ar_year")])


def build_version_history(change_log: DataFrame, levels: int | None = None) -> DataFrame:
    """Close each change at the next change of the same row: ``[transaction_id, end_transaction_id)``.

    The next change is found with the dyadic successor lookup rather than a
    ``lead`` window, so a row with a very long history is not sorted in one task.
    Returns the full version table; ``current`` of it is the current table.
    """
    changes = change_log.dropDuplicates(["id", "transaction_id"])
    levels = levels or txn_levels((changes, "transaction_id"))
    probes = changes.select("id", "transaction_id", "operation_type")
    rows = changes.select("id", F.col("transaction_id").alias("next_txn"))
    nxt = nearest(probes, rows, ["id"], ["id", "transaction_id"], "transaction_id", "next_txn",
                  F.struct("next_txn"), levels, direction="after", out="n")
    return nxt.select("id", "transaction_id", F.col("n.next_txn").alias("end_transaction_id"),
                      (F.col("n").isNull() & (F.col("operation_type") != DELETE)).alias("is_current"))


def run_snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return snapshot_as_of(t.filings, t.business_versions)


def run_offices_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return offices_as_of(t.filings, t.address_versions)


def run_parties_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return parties_as_of(t.filings, t.party_role_versions, t.parties, t.address_versions)


def run_shares_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return shares_as_of(t.filings, t.share_class_versions)


def run_adjacent_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return adjacent_versions(t.filings, t.business_versions)


def run_active_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return active_roles(t.party_role_versions, t.businesses)


def run_name_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return name_changes(t.filings, t.business_versions)


def run_registry_as_of_date(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return registry_as_of_date(t.filings, t.business_versions)


def run_build_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return build_version_history(t.business_versions.drop("end_transaction_id"))


_VISIBLE = "v.transaction_id <= f.transaction_id AND v.operation_type <> 2 AND (v.end_transaction_id IS NULL OR v.end_transaction_id > f.transaction_id)"

SNAPSHOT_AS_OF_SQL = f"""
SELECT f.id AS filing_id, f.business_id,
  max(v.transaction_id) AS version_txn,
  arg_max_null(v.legal_name, v.transaction_id) AS legal_name, arg_max_null(v.legal_type, v.transaction_id) AS legal_type,
  arg_max_null(v.state, v.transaction_id) AS state, arg_max_null(v.last_ar_date, v.transaction_id) AS last_ar_date
FROM filings f LEFT JOIN business_versions v ON v.id = f.business_id AND {_VISIBLE}
WHERE f.transaction_id IS NOT NULL GROUP BY f.id, f.business_id
"""

OFFICES_AS_OF_SQL = f"""
SELECT f.id AS filing_id, v.office_type, v.address_type,
  arg_max_null(v.id, (v.transaction_id, v.id)) AS address_id, arg_max_null(v.street, (v.transaction_id, v.id)) AS street,
  arg_max_null(v.city, (v.transaction_id, v.id)) AS city, arg_max_null(v.region, (v.transaction_id, v.id)) AS region,
  arg_max_null(v.country, (v.transaction_id, v.id)) AS country, arg_max_null(v.postal_code, (v.transaction_id, v.id)) AS postal_code
FROM filings f JOIN address_versions v ON v.business_id = f.business_id AND {_VISIBLE}
WHERE f.transaction_id IS NOT NULL AND v.office_id IS NOT NULL AND v.office_type IS NOT NULL
GROUP BY f.id, v.office_type, v.address_type
"""

PARTIES_AS_OF_SQL = f"""
WITH r AS (
  SELECT f.id AS filing_id, f.transaction_id AS t, v.party_id, list_sort(list_distinct(list(v.role))) AS roles
  FROM filings f JOIN party_role_versions v ON v.business_id = f.business_id AND {_VISIBLE}
  WHERE f.transaction_id IS NOT NULL AND v.cessation_date IS NULL
  GROUP BY f.id, f.transaction_id, v.party_id)
SELECT r.filing_id, r.party_id, r.roles, p.party_type, p.first_name, p.last_name, p.organization_name,
  CASE WHEN EXISTS (SELECT 1 FROM address_versions a WHERE a.id = p.delivery_address_id AND a.transaction_id <= r.t
        AND a.operation_type <> 2 AND (a.end_transaction_id IS NULL OR a.end_transaction_id > r.t)
        AND trim(coalesce(a.postal_code, '')) <> '') THEN p.delivery_address_id END AS delivery_address_id,
  CASE WHEN EXISTS (SELECT 1 FROM address_versions a WHERE a.id = p.mailing_address_id AND a.transaction_id <= r.t
        AND a.operation_type <> 2 AND (a.end_transaction_id IS NULL OR a.end_transaction_id > r.t))
       THEN p.mailing_address_id END AS mailing_address_id
FROM r JOIN parties p ON p.id = r.party_id
"""

SHARES_AS_OF_SQL = f"""
WITH c AS (
  SELECT f.id AS filing_id, v.id AS class_id, arg_max_null(v, v.transaction_id) AS v
  FROM filings f JOIN share_class_versions v ON v.business_id = f.business_id AND {_VISIBLE}
  WHERE f.transaction_id IS NOT NULL GROUP BY f.id, v.id)
SELECT filing_id, class_id, v.name, v.priority, v.max_share_flag, v.max_shares, v.par_value, v.currency,
  coalesce((SELECT list(s.name ORDER BY s.priority NULLS LAST, s.id NULLS LAST) FROM unnest(v.series) AS u(s)), [])
    AS series_names
FROM c
"""

ADJACENT_VERSIONS_SQL = """
SELECT f.id AS filing_id,
  (SELECT max(v.transaction_id) FROM business_versions v WHERE v.id = f.business_id AND v.operation_type <> 2
     AND v.transaction_id < f.transaction_id) AS before_txn,
  (SELECT min(v.transaction_id) FROM business_versions v WHERE v.id = f.business_id AND v.operation_type <> 2
     AND v.transaction_id > f.transaction_id) AS after_txn,
  (SELECT arg_max_null(v.legal_name, v.transaction_id) FROM business_versions v WHERE v.id = f.business_id
     AND v.operation_type <> 2 AND v.transaction_id < f.transaction_id) AS before_name,
  (SELECT arg_min_null(v.legal_name, v.transaction_id) FROM business_versions v WHERE v.id = f.business_id
     AND v.operation_type <> 2 AND v.transaction_id > f.transaction_id) AS after_name
FROM filings f WHERE f.transaction_id IS NOT NULL
"""

ACTIVE_ROLES_SQL = """
SELECT r.id AS role_id, r.business_id, r.party_id, r.role,
  coalesce(r.role = 'director' AND b.legal_type = 'CP', false) AS withhold_mailing
FROM party_role_versions r LEFT JOIN businesses b ON b.id = r.business_id
WHERE r.end_transaction_id IS NULL AND r.operation_type <> 2 AND r.business_id IS NOT NULL
  AND CAST(r.appointment_date AS DATE) <= DATE '2026-06-30'
  AND (r.cessation_date IS NULL OR CAST(r.cessation_date AS DATE) > DATE '2026-06-30')
"""

NAME_CHANGES_SQL = """
SELECT f.id AS filing_id, f.business_id, f.filing_type, o.legal_name AS old_name, n.legal_name AS new_name
FROM filings f
JOIN business_versions o ON o.id = f.business_id AND o.end_transaction_id = f.transaction_id
JOIN business_versions n ON n.id = f.business_id AND n.transaction_id = f.transaction_id
WHERE o.legal_name IS DISTINCT FROM n.legal_name
"""

REGISTRY_AS_OF_DATE_SQL = """
WITH t AS (SELECT max(transaction_id) AS t FROM filings
           WHERE transaction_id IS NOT NULL AND completion_date <= TIMESTAMPTZ '2024-01-01 00:00:00+00')
SELECT v.id AS business_id, max(v.transaction_id) AS version_txn,
  arg_max_null(v.identifier, v.transaction_id) AS identifier, arg_max_null(v.legal_name, v.transaction_id) AS legal_name,
  arg_max_null(v.legal_type, v.transaction_id) AS legal_type, arg_max_null(v.state, v.transaction_id) AS state,
  arg_max_null(v.last_ar_year, v.transaction_id) AS last_ar_year
FROM business_versions v, t
WHERE v.transaction_id <= t.t AND v.operation_type <> 2 AND (v.end_transaction_id IS NULL OR v.end_transaction_id > t.t)
GROUP BY v.id
"""

BUILD_VERSION_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT id, transaction_id, operation_type FROM business_versions)
SELECT id, transaction_id, lead(transaction_id) OVER (PARTITION BY id ORDER BY transaction_id) AS end_transaction_id,
  lead(transaction_id) OVER (PARTITION BY id ORDER BY transaction_id) IS NULL AND operation_type <> 2 AS is_current
FROM c
"""
