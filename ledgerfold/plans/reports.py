"""Statistical reports: counts, formations and dissolutions, board sizes, filing reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold import DEFAULT_AS_OF
from ledgerfold.functions.calendar import local_date, local_wall_clock
from ledgerfold.operators.versions import current
from ledgerfold.sources.sinks import write_titled_csv
from ledgerfold.sources.tables import Tables

BUCKETS = ("Having One Director", "Having Two or Three Directors", "Having Four or More Directors")


def business_counts(businesses: DataFrame, legal_types: Sequence[str] = ("BEN",)) -> DataFrame:
    spark = businesses.sparkSession
    types = spark.createDataFrame([(t,) for t in legal_types], "legal_type string")
    counts = businesses.where(F.col("legal_type").isin(*legal_types)).groupBy("legal_type").count()
    return types.join(counts, "legal_type", "left").select(
        "legal_type", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("business_count"))


def _by_local_year(businesses: DataFrame, column: str, as_of: str, years: int,
                   legal_types: Sequence[str] | None) -> DataFrame:
    cutoff = F.add_months(local_date(F.lit(as_of).cast("timestamp")), -12 * years)
    b = businesses.where(F.col(column).isNotNull())
    if legal_types is not None:
        b = b.where(F.col("legal_type").isin(*legal_types))
    day = local_date(F.col(column))
    return (b.where(day > cutoff).groupBy(F.year(day).alias("year")).agg(F.count("*").alias("business_count"))
            .select(F.col("year").cast("int"), "business_count"))


def formations_by_year(businesses: DataFrame, as_of: str = DEFAULT_AS_OF, years: int = 9,
                       legal_types: Sequence[str] | None = None) -> DataFrame:
    """Businesses founded per local year over the last ``years`` years."""
    return _by_local_year(businesses, "founding_date", as_of, years, legal_types)


def dissolutions_by_year(businesses: DataFrame, as_of: str = DEFAULT_AS_OF, years: int = 9,
                         legal_types: Sequence[str] | None = None) -> DataFrame:
    """Businesses dissolved per local year over the last ``years`` years."""
    return _by_local_year(businesses, "dissolution_date", as_of, years, legal_types)


def board_size_distribution(party_role_versions: DataFrame, parties: DataFrame) -> DataFrame:
    """Businesses with one, two or three, and four or more unceased directors (empty buckets show 0)."""
    directors = (current(party_role_versions)
                 .where(F.col("business_id").isNotNull() & (F.col("role") == "director")
                        & F.col("cessation_date").isNull())
                 .join(parties.select(F.col("id").alias("party_id")), "party_id", "left_semi"))
    per_business = directors.groupBy("business_id").count()
    n = F.col("count")
    totals = per_business.agg(F.count_if(n == 1).alias("b1"), F.count_if(n.between(2, 3)).alias("b2"),
                              F.count_if(n >= 4).alias("b3"))
    return totals.select(F.explode(F.array(
        *[F.struct(F.lit(label).alias("bucket"), F.col(c).cast("bigint").alias("business_count"))
          for label, c in zip(BUCKETS, ("b1", "b2", "b3"))])).alias("r")).select("r.bucket", "r.business_count")


def out_of_province_directors(businesses: DataFrame, party_role_versions: DataFrame, parties: DataFrame,
                              address_versions: DataFrame) -> DataFrame:
    """Director-address links outside BC; the address OR-match is an explode plus an equi-join."""
    roles = (current(party_role_versions).where(F.col("role") == "director")
             .join(businesses.select(F.col("id").alias("business_id")), "business_id", "left_semi")
             .select(F.col("id").alias("role_id"), "party_id"))
    links = (parties.select(F.col("id").alias("party_id"),
                            F.explode(F.array_distinct(F.array_compact(F.array("delivery_address_id",
                                                                               "mailing_address_id"))))
                            .alias("address_id")))
    addrs = current(address_versions).where(F.col("region").isNotNull() & (F.lower(F.col("region")) != "bc")) \
        .select(F.col("id").alias("address_id"))
    return roles.join(links, "party_id").join(addrs, "address_id").agg(F.count("*").alias("link_count"))


def coop_monthly_statistics(businesses: DataFrame, party_role_versions: DataFrame, parties: DataFrame,
                            address_versions: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    created = formations_by_year(businesses, as_of).select(
        F.lit("created").alias("section"), F.col("year").cast("string").alias("label"),
        F.col("business_count").alias("value"))
    dissolved = dissolutions_by_year(businesses, as_of).select(
        F.lit("dissolved").alias("section"), F.col("year").cast("string").alias("label"),
        F.col("business_count").alias("value"))
    boards = board_size_distribution(party_role_versions, parties).select(
        F.lit("directors").alias("section"), F.col("bucket").alias("label"), F.col("business_count").alias("value"))
    non_bc = out_of_province_directors(businesses, party_role_versions, parties, address_versions).select(
        F.lit("non_bc_directors").alias("section"), F.lit("").alias("label"), F.col("link_count").alias("value"))
    return created.unionByName(dissolved).unionByName(boards).unionByName(non_bc)


def daily_filing_report(filings: DataFrame, businesses: DataFrame, users: DataFrame,
                        date_from: str = "2026-01-01", date_to: str = "2026-06-30") -> DataFrame:
    """Incorporations and BEN/BC alterations filed on the given local days, with filer and local times."""
    day = local_date(F.col("filing_date"))
    f = filings.where(day.between(F.lit(date_from).cast("date"), F.lit(date_to).cast("date"))
                      & F.col("filing_type").isin("incorporationApplication", "alteration"))
    b = businesses.select(F.col("id").alias("business_id"), "identifier", "legal_name", "legal_type")
    u = users.select(F.col("id").alias("submitter_id"), F.col("username").alias("filing_user"))
    section = (F.when(F.col("filing_type") == "incorporationApplication", "incorporations")
               .when((F.col("filing_type") == "alteration") & (F.col("legal_type") == "BEN"), "benefit_alterations")
               .when((F.col("filing_type") == "alteration") & (F.col("legal_type") == "BC"), "bc_alterations"))
    return (f.join(b, "business_id").join(u, "submitter_id")
            .select(section.alias("section"), F.col("id").alias("filing_id"), "identifier", "legal_name", "filing_user",
                    "status", local_wall_clock(F.col("filing_date")).alias("filing_time_local"),
                    local_wall_clock(F.col("effective_date")).alias("effective_time_local"))
            .where(F.col("section").isNotNull()))


def monthly_coop_filings(filings: DataFrame, businesses: DataFrame, as_of: str = DEFAULT_AS_OF,
                         months: int = 6) -> DataFrame:
    """Per cooperative, filings completed in the last ``months`` months, plus a SUM row."""
    d = F.date_sub(local_date(F.lit(as_of).cast("timestamp")), 1)
    done = local_date(F.col("completion_date"))
    f = filings.where((F.col("status") == "COMPLETED") & (done > F.add_months(d, -months)) & (done <= d))
    coops = businesses.where(F.col("legal_type") == "CP").select(F.col("id").alias("business_id"), "identifier",
                                                                 "legal_name")
    per = (f.join(coops, "business_id").groupBy("business_id", "identifier", "legal_name")
           .agg(F.count("*").alias("filings_completed"),
                F.array_join(F.array_sort(F.collect_list("filing_type")), ", ").alias("filing_types"))
           .select(F.col("identifier").alias("cooperative_number"), F.col("legal_name").alias("cooperative_name"),
                   "filings_completed", "filing_types"))
    total = per.agg(F.sum("filings_completed").alias("filings_completed")).select(
        F.lit("SUM").alias("cooperative_number"), F.lit(None).cast("string").alias("cooperative_name"),
        F.col("filings_completed").cast("bigint"), F.lit(None).cast("string").alias("filing_types"))
    return per.unionByName(total)


def write_daily_filing_report(report: DataFrame, path: str) -> str:
    """Titled CSV: one section per kind, ordered by local filing time, 'No data' for an empty kind."""
    sections = []
    for name in ("incorporations", "benefit_alterations", "bc_alterations"):
        sections.append((name, report.where(F.col("section") == name).drop("section"),
                         ["filing_time_local", "filing_id"]))
    return write_titled_csv(sections, path)


def write_coop_monthly_statistics(stats: DataFrame, path: str) -> str:
    sections = [(name, stats.where(F.col("section") == name).drop("section"), ["label"])
                for name in ("created", "dissolved", "directors", "non_bc_directors")]
    return write_titled_csv(sections, path)


def run_business_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return business_counts(Tables(spark, data_dir).businesses)


def run_formations_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return formations_by_year(Tables(spark, data_dir).businesses)


def run_dissolutions_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return dissolutions_by_year(Tables(spark, data_dir).businesses)


def run_board_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return board_size_distribution(t.party_role_versions, t.parties)


def run_out_of_province_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return out_of_province_directors(t.businesses, t.party_role_versions, t.parties, t.address_versions)


def run_coop_monthly_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return coop_monthly_statistics(t.businesses, t.party_role_versions, t.parties, t.address_versions)


def run_daily_filing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return daily_filing_report(t.filings, t.businesses, t.users)


def run_monthly_coop_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return monthly_coop_filings(t.filings, t.businesses)


BUSINESS_COUNTS_SQL = """
SELECT 'BEN' AS legal_type, count(*) FILTER (WHERE legal_type = 'BEN') AS business_count FROM businesses
"""

FORMATIONS_BY_YEAR_SQL = """
SELECT CAST(year(CAST(timezone('America/Vancouver', founding_date) AS DATE)) AS INTEGER) AS year, count(*) AS business_count
FROM businesses WHERE CAST(timezone('America/Vancouver', founding_date) AS DATE) > DATE '2026-06-30' - INTERVAL 9 YEAR
GROUP BY 1
"""

DISSOLUTIONS_BY_YEAR_SQL = """
SELECT CAST(year(CAST(timezone('America/Vancouver', dissolution_date) AS DATE)) AS INTEGER) AS year, count(*) AS business_count
FROM businesses WHERE CAST(timezone('America/Vancouver', dissolution_date) AS DATE) > DATE '2026-06-30' - INTERVAL 9 YEAR
GROUP BY 1
"""

BOARD_SIZE_DISTRIBUTION_SQL = """
WITH n AS (SELECT r.business_id, count(*) AS n FROM party_role_versions r
           WHERE r.end_transaction_id IS NULL AND r.operation_type <> 2 AND r.business_id IS NOT NULL
             AND r.role = 'director' AND r.cessation_date IS NULL AND r.party_id IN (SELECT id FROM parties)
           GROUP BY r.business_id)
SELECT 'Having One Director' AS bucket, count(*) FILTER (WHERE n = 1) AS business_count FROM n
UNION ALL SELECT 'Having Two or Three Directors', count(*) FILTER (WHERE n BETWEEN 2 AND 3) FROM n
UNION ALL SELECT 'Having Four or More Directors', count(*) FILTER (WHERE n >= 4) FROM n
"""

OUT_OF_PROVINCE_DIRECTORS_SQL = """
SELECT count(*) AS link_count
FROM party_role_versions r
JOIN parties p ON p.id = r.party_id
JOIN address_versions a ON (a.id = p.delivery_address_id OR a.id = p.mailing_address_id)
WHERE r.end_transaction_id IS NULL AND r.operation_type <> 2 AND r.role = 'director'
  AND r.business_id IN (SELECT id FROM businesses)
  AND a.end_transaction_id IS NULL AND a.operation_type <> 2 AND a.region IS NOT NULL AND lower(a.region) <> 'bc'
"""

DAILY_FILING_REPORT_SQL = """
SELECT CASE WHEN f.filing_type = 'incorporationApplication' THEN 'incorporations'
            WHEN b.legal_type = 'BEN' THEN 'benefit_alterations' ELSE 'bc_alterations' END AS section,
  f.id AS filing_id, b.identifier, b.legal_name, u.username AS filing_user, f.status,
  CAST(timezone('America/Vancouver', f.filing_date) AS TIMESTAMP) AS filing_time_local,
  CAST(timezone('America/Vancouver', f.effective_date) AS TIMESTAMP) AS effective_time_local
FROM filings f JOIN businesses b ON b.id = f.business_id JOIN users u ON u.id = f.submitter_id
WHERE CAST(timezone('America/Vancouver', f.filing_date) AS DATE) BETWEEN DATE '2026-01-01' AND DATE '2026-06-30'
  AND (f.filing_type = 'incorporationApplication' OR (f.filing_type = 'alteration' AND b.legal_type IN ('BEN', 'BC')))
"""

MONTHLY_COOP_FILINGS_SQL = """
WITH f AS (SELECT b.identifier, b.legal_name, f.filing_type FROM filings f JOIN businesses b ON b.id = f.business_id
           WHERE f.status = 'COMPLETED' AND b.legal_type = 'CP'
             AND CAST(timezone('America/Vancouver', f.completion_date) AS DATE) > DATE '2026-06-30' - INTERVAL 6 MONTH
             AND CAST(timezone('America/Vancouver', f.completion_date) AS DATE) <= DATE '2026-06-30'),
p AS (SELECT identifier AS cooperative_number, legal_name AS cooperative_name, count(*) AS filings_completed,
             array_to_string(list_sort(list(filing_type)), ', ') AS filing_types
      FROM f GROUP BY identifier, legal_name)
SELECT * FROM p
UNION ALL SELECT 'SUM', NULL, CAST(sum(filings_completed) AS BIGINT), NULL FROM p
"""


COOP_MONTHLY_STATISTICS_SQL = f"""
SELECT 'created' AS section, CAST(year AS VARCHAR) AS label, business_count AS value FROM ({FORMATIONS_BY_YEAR_SQL})
UNION ALL SELECT 'dissolved', CAST(year AS VARCHAR), business_count FROM ({DISSOLUTIONS_BY_YEAR_SQL})
UNION ALL SELECT 'directors', bucket, business_count FROM ({BOARD_SIZE_DISTRIBUTION_SQL})
UNION ALL SELECT 'non_bc_directors', '', link_count FROM ({OUT_OF_PROVINCE_DIRECTORS_SQL})
"""
