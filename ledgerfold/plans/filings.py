"""The filing ledger: parsing bodies, statuses, effective dates, ordering and links.

Bodies are parsed once per job into a VARIANT column; every path read is a
typed getter that turns dirty input into NULL instead of failing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerfold import DEFAULT_AS_OF
from ledgerfold.functions.calendar import local_date, local_wall_clock, next_local_midnight
from ledgerfold.functions.json_body import (
    get_array, get_date, get_int, get_int_array, get_str, get_text, get_timestamp, has_value,
    parse_body, sections_in_text_order,
)
from ledgerfold.operators.predecessors import latest_with_lower_key
from ledgerfold.session import ensure_checkpoint_dir
from ledgerfold.sources.tables import Tables

V = "__body"


def with_body(filings: DataFrame) -> DataFrame:
    """Add the parsed body (VARIANT, NULL when absent or malformed)."""
    return filings.withColumn(V, parse_body("filing_json"))


def explode_legal_filings(filings: DataFrame) -> DataFrame:
    """One row per known legal-filing section of each parseable body, in body order."""
    b = with_body(filings)  # a malformed body holds no section, and a condition on it would parse every body twice
    sections = F.array_distinct(sections_in_text_order("filing_json", F.col(V)))
    return b.select(F.col("id").alias("filing_id"), get_text(F.col(V), "$.filing.header.name").alias("header_name"),
                    F.posexplode(sections).alias("position", "section")) \
        .select("filing_id", F.col("position").cast("int"), "section", "header_name")


def unparsable_bodies(filings: DataFrame) -> DataFrame:
    """Filings whose body text is present but is not valid JSON (side table of the parser)."""
    return (with_body(filings).where(F.col("filing_json").isNotNull() & F.col(V).isNull())
            .select(F.col("id").alias("filing_id")))


def extract_filing_fields(filings: DataFrame) -> DataFrame:
    v = F.col(V)
    return with_body(filings).select(
        F.col("id").alias("filing_id"),
        get_str(v, "$.filing.header.name").alias("header_name"),
        get_date(v, "$.filing.header.date").alias("header_date"),
        get_timestamp(v, "$.filing.header.effectiveDate").alias("header_effective"),
        get_str(v, "$.filing.business.legalType").alias("legal_type"),
        get_date(v, "$.filing.annualReport.annualReportDate").alias("ar_date"),
        get_date(v, "$.filing.annualReport.annualGeneralMeetingDate").alias("agm_date"),
        get_int(v, "$.filing.correction.correctedFilingId").alias("corrected_filing_id"),
        get_int_array(v, "$.filing.header.legacyIds").alias("legacy_ids"),
    )


def filter_filings(
    filings: DataFrame,
    statuses: Sequence[str] = ("PAID", "PENDING", "DRAFT", "ERROR"),
    after: str | None = "2026-01-01 00:00:00",
) -> DataFrame:
    cond = F.col("status").isin(*statuses)
    if after is not None:
        cond = cond & (F.col("filing_date") >= F.lit(after).cast("timestamp"))
    return filings.where(cond).select(F.col("id").alias("filing_id"), "business_id", "status", "filing_date",
                                      "effective_date")


def derive_filing_status(filings: DataFrame) -> DataFrame:
    """Status recomputed from the row's facts, the edit lock, and disagreement with the stored status."""
    derived = (
        F.when(F.col("filing_type") == "epoch", "EPOCH")
        .when(F.col("transaction_id").isNotNull(), "COMPLETED")
        .when(F.col("payment_completion_date").isNotNull() | (F.col("source") == "LEGACY"), "PAID")
        .when(F.col("payment_id").isNotNull(), "PENDING")
        .otherwise("DRAFT")
    )
    legacy_ids = get_array(F.col(V), "$.filing.header.legacyIds")
    locked = (F.coalesce(F.col("deletion_locked"), F.lit(False)) | F.col("payment_id").isNotNull()
              | F.coalesce(F.size(legacy_ids) > 0, F.lit(False)))
    return with_body(filings).select(
        F.col("id").alias("filing_id"), derived.alias("derived_status"), locked.alias("locked"),
        F.coalesce(derived != F.col("status"), F.lit(True)).alias("differs"))


def resolve_effective_dates(filings: DataFrame, businesses: DataFrame) -> DataFrame:
    """Effective date from header, future-effective date, local-midnight rule and payment time."""
    v = F.col(V)
    name = get_str(v, "$.filing.header.name")
    header_effective = get_timestamp(v, "$.filing.header.effectiveDate")
    future = get_timestamp(v, "$.filing.header.futureEffectiveDate")
    e = F.coalesce(header_effective, F.col("filing_date"))
    not_coop = F.coalesce(F.col("legal_type") != "CP", F.lit(True))
    e = (F.when(name.isin("incorporationApplication", "registration") & future.isNotNull(), future)
         .when((name == "changeOfAddress") & not_coop, next_local_midnight(F.col("filing_date")))
         .otherwise(e))
    paid = F.col("payment_completion_date")
    e = F.when((F.col("status") == "COMPLETED") & (e.isNull() | (paid > e)), paid).otherwise(e)
    b = businesses.select(F.col("id").alias("business_id"), "legal_type")
    return (with_body(filings).join(b, "business_id", "left")
            .select(F.col("id").alias("filing_id"), e.alias("effective_date"))
            .join(filings.select(F.col("id").alias("filing_id"), "payment_completion_date"), "filing_id")
            .select("filing_id", "effective_date",
                    F.coalesce(F.col("effective_date") > F.col("payment_completion_date"), F.lit(False))
                    .alias("future_effective")))


def classify_historic_filings(filings: DataFrame) -> DataFrame:
    """Filings dated before their business's single epoch, or legacy-sourced before the cut-over."""
    epochs = (filings.where(F.col("status") == "EPOCH").groupBy("business_id")
              .agg(F.count("*").alias("n_epochs"), F.min_by("filing_date", "id").alias("epoch_date"),
                   F.min_by("transaction_id", "id").alias("epoch_txn"))
              .where(F.col("n_epochs") == 1))
    v = F.col(V)
    header_date = get_date(v, "$.filing.header.date").cast("timestamp")
    before = F.coalesce(header_date < F.col("epoch_date"), F.lit(False))
    historical = F.coalesce((get_text(v, "$.filing.header.source") == "LEGACY")
                            & (get_text(v, "$.filing.header.date") < "2019-03-08"), F.lit(False))
    has_legacy_ids = F.coalesce(F.size(get_array(v, "$.filing.header.legacyIds")) > 0, F.lit(False))
    return (with_body(filings).where(F.col(V).isNotNull()).join(epochs, "business_id", "left")
            .select(F.col("id").alias("filing_id"), before.alias("before_epoch"), historical.alias("historical_legacy"),
                    (before | historical).alias("skips_validation"),
                    F.when(before & has_legacy_ids, F.col("epoch_txn")).alias("epoch_transaction_id")))


def latest_filings(filings: DataFrame, filing_type: str | None = None) -> DataFrame:
    """Latest completed filing per business (optionally of a type or holding that section).

    An aggregate (``max`` of an ordered struct) rather than a window, so the
    work is combined map-side and a busy business never lands in one task.
    """
    cand = filings.where((F.col("status") == "COMPLETED") & F.col("filing_date").isNotNull())
    if filing_type is not None:
        cand = with_body(cand).where((F.col("filing_type") == filing_type)
                                     | has_value(F.col(V), f"$.filing.{filing_type}"))
    best = F.max(F.struct("filing_date", "id", "filing_type")).alias("best")
    return (cand.groupBy("business_id").agg(best)
            .select("business_id", F.col("best.id").alias("filing_id"), F.col("best.filing_type").alias("filing_type"),
                    F.col("best.filing_date").alias("filing_date")))


def previous_completed_filing(filings: DataFrame) -> DataFrame:
    """For each dated filing, the latest-effective completed filing with both a lower id and an earlier effective date."""
    dated = filings.where(F.col("effective_date").isNotNull())
    return latest_with_lower_key(dated, "business_id", "effective_date", "id", F.col("status") == "COMPLETED",
                                 "previous_filing_id").withColumnRenamed("id", "filing_id")


def ledger_page(
    filings: DataFrame,
    statuses: Sequence[str] = ("COMPLETED", "PAID"),
    start: int = 0,
    size: int = 10,
) -> DataFrame:
    """Newest-first page of each business's ledger.

    The rank filter has an upper bound, so Spark inserts a partial
    window-group limit before the shuffle: each map task forwards at most
    ``start + size`` rows per business, however busy the business is.
    """
    w = Window.partitionBy("business_id").orderBy(F.col("filing_date").desc_nulls_last(), F.col("id").desc())
    ranked = filings.where(F.col("status").isin(*statuses)).withColumn("rn", F.row_number().over(w))
    return (ranked.where(F.col("rn") <= start + size).where(F.col("rn") > start)
            .select("business_id", (F.col("rn") - 1).cast("int").alias("rank"), F.col("id").alias("filing_id"),
                    "filing_type", "status", "filing_date"))


def filing_headers(filings: DataFrame) -> DataFrame:
    """Displayed status with correction state, legacy ids and the corrected filing."""
    parent = filings.select(F.col("id").alias("parent_filing_id"), F.col("filing_type").alias("p_type"),
                            F.col("status").alias("p_status"))
    v = F.col(V)
    is_corrected = F.coalesce((F.col("p_type") == "correction") & (F.col("p_status") == "COMPLETED"), F.lit(False))
    pending = F.coalesce((F.col("p_type") == "correction") & (F.col("p_status") == "PENDING_CORRECTION"), F.lit(False))
    legacy_ids = F.coalesce(get_int_array(v, "$.filing.header.legacyIds"), F.array().cast("array<bigint>"))
    return (with_body(filings).join(parent, "parent_filing_id", "left")
            .select(F.col("id").alias("filing_id"),
                    F.when((F.col("status") == "COMPLETED") & is_corrected, "CORRECTED")
                    .otherwise(F.col("status")).alias("display_status"),
                    is_corrected.alias("is_corrected"), pending.alias("is_correction_pending"),
                    legacy_ids.alias("legacy_ids"),
                    F.when(F.col("filing_type") == "correction", get_int(v, "$.filing.correction.correctedFilingId"))
                    .alias("corrected_filing_id")))


def correction_chains(filings: DataFrame) -> DataFrame:
    """Walk parent links from each corrected filing to the last correction of its chain.

    Each round advances every unfinished walk by one link with one join, so
    the number of rounds is the longest chain, not the number of filings.
    Each round is checkpointed to the shared folder, which cuts lineage and
    lets a lost executor's work be read back instead of recomputed.
    """
    spark = filings.sparkSession
    ensure_checkpoint_dir(spark)
    links = filings.select(F.col("id").alias("cur"), F.col("parent_filing_id").alias("next"))
    ids = filings.select(F.col("id").alias("next"), F.lit(True).alias("next_exists"))
    state = filings.where(F.col("parent_filing_id").isNotNull()).select(
        F.col("id").alias("filing_id"), F.col("id").alias("cur"), F.array(F.col("id")).alias("path"),
        F.lit(0).alias("depth"), F.lit(False).alias("done"), F.lit(False).alias("cyclic"))
    finished = None
    while True:
        step = (state.join(links, "cur", "left").join(ids, "next", "left")
                .withColumn("revisit", F.coalesce(F.array_contains("path", F.col("next")), F.lit(False))))
        stop = F.col("next").isNull() | F.col("next_exists").isNull() | F.col("revisit")
        step = step.select(
            "filing_id",
            F.when(stop, F.col("cur")).otherwise(F.col("next")).alias("cur"),
            F.when(stop, F.col("path")).otherwise(F.concat("path", F.array("next"))).alias("path"),
            F.when(stop, F.col("depth")).otherwise(F.col("depth") + 1).alias("depth"),
            stop.alias("done"), F.col("revisit").alias("cyclic"))
        step = step.checkpoint()
        done_now = step.where("done")
        finished = done_now if finished is None else finished.unionByName(done_now)
        state = step.where(~F.col("done"))
        if state.isEmpty():
            break
    return finished.select("filing_id", F.col("cur").alias("final_filing_id"), F.col("depth").cast("int"),
                           "cyclic")


def localize_filing_times(filings: DataFrame) -> DataFrame:
    """Local date, next local midnight and the report string of each filing."""
    local = local_wall_clock(F.col("filing_date"))
    report = F.concat(F.date_format(local, "MMMM d, yyyy"), F.lit(" at "), F.date_format(local, "h:mm"), F.lit(" "),
                      F.lower(F.date_format(local, "a")), F.lit(" Pacific time"))
    return filings.where(F.col("filing_date").isNotNull()).select(
        F.col("id").alias("filing_id"), local_date(F.col("effective_date")).alias("local_date"),
        next_local_midnight(F.col("filing_date")).alias("next_local_midnight"), report.alias("report_string"))


def run_explode_legal_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_legal_filings(Tables(spark, data_dir).filings)


def run_extract_filing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_filing_fields(Tables(spark, data_dir).filings)


def run_filter_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_filings(Tables(spark, data_dir).filings)


def run_derive_filing_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive_filing_status(Tables(spark, data_dir).filings)


def run_resolve_effective_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return resolve_effective_dates(t.filings, t.businesses)


def run_classify_historic_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_historic_filings(Tables(spark, data_dir).filings)


def run_latest_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_filings(Tables(spark, data_dir).filings)


def run_previous_completed_filing(spark: SparkSession, data_dir: str) -> DataFrame:
    return previous_completed_filing(Tables(spark, data_dir).filings)


def run_ledger_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_page(Tables(spark, data_dir).filings)


def run_filing_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return filing_headers(Tables(spark, data_dir).filings)


def run_correction_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return correction_chains(Tables(spark, data_dir).filings)


def run_localize_filing_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return localize_filing_times(Tables(spark, data_dir).filings)


FILTER_FILINGS_SQL = """
SELECT id AS filing_id, business_id, status, filing_date, effective_date FROM filings
WHERE status IN ('PAID', 'PENDING', 'DRAFT', 'ERROR') AND filing_date >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
"""

DERIVE_FILING_STATUS_SQL = """
WITH f AS (
  SELECT *, CASE WHEN filing_type = 'epoch' THEN 'EPOCH'
                 WHEN transaction_id IS NOT NULL THEN 'COMPLETED'
                 WHEN payment_completion_date IS NOT NULL OR source = 'LEGACY' THEN 'PAID'
                 WHEN payment_id IS NOT NULL THEN 'PENDING' ELSE 'DRAFT' END AS d,
         CASE WHEN json_valid(filing_json) THEN filing_json END AS j
  FROM filings)
SELECT id AS filing_id, d AS derived_status,
  coalesce(deletion_locked, false) OR payment_id IS NOT NULL
    OR coalesce(json_type(j, '$.filing.header.legacyIds') = 'ARRAY'
                AND json_array_length(j, '$.filing.header.legacyIds') > 0, false) AS locked,
  coalesce(d <> status, true) AS differs
FROM f
"""

LATEST_FILINGS_SQL = """
SELECT business_id, arg_max_null(id, (filing_date, id)) AS filing_id, arg_max_null(filing_type, (filing_date, id)) AS filing_type,
       max(filing_date) AS filing_date
FROM filings WHERE status = 'COMPLETED' AND filing_date IS NOT NULL GROUP BY business_id
"""

PREVIOUS_COMPLETED_FILING_SQL = """
SELECT f.id AS filing_id,
  (SELECT c.id FROM filings c
   WHERE c.business_id = f.business_id AND c.status = 'COMPLETED' AND c.id < f.id
     AND c.effective_date < f.effective_date
   ORDER BY c.effective_date DESC, c.id DESC LIMIT 1) AS previous_filing_id
FROM filings f WHERE f.effective_date IS NOT NULL
"""

LEDGER_PAGE_SQL = """
SELECT business_id, CAST(rn - 1 AS INTEGER) AS rank, id AS filing_id, filing_type, status, filing_date FROM (
  SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY filing_date DESC NULLS LAST, id DESC) AS rn
  FROM filings WHERE status IN ('COMPLETED', 'PAID'))
WHERE rn <= 10
"""

FILING_HEADERS_SQL = """
WITH f AS (SELECT *, CASE WHEN json_valid(filing_json) THEN filing_json END AS j FROM filings)
SELECT f.id AS filing_id,
  CASE WHEN f.status = 'COMPLETED' AND coalesce(p.filing_type = 'correction' AND p.status = 'COMPLETED', false)
       THEN 'CORRECTED' ELSE f.status END AS display_status,
  coalesce(p.filing_type = 'correction' AND p.status = 'COMPLETED', false) AS is_corrected,
  coalesce(p.filing_type = 'correction' AND p.status = 'PENDING_CORRECTION', false) AS is_correction_pending,
  CASE WHEN json_type(f.j, '$.filing.header.legacyIds') = 'ARRAY'
        AND NOT EXISTS (SELECT 1 FROM unnest(json_extract(f.j, '$.filing.header.legacyIds[*]')) AS t(x)
                        WHERE json_type(x) NOT IN ('BIGINT', 'UBIGINT'))
       THEN CAST(json_extract(f.j, '$.filing.header.legacyIds') AS BIGINT[]) ELSE []::BIGINT[] END AS legacy_ids,
  CASE WHEN f.filing_type = 'correction' AND json_type(f.j, '$.filing.correction.correctedFilingId') IN ('BIGINT', 'UBIGINT')
       THEN CAST(json_extract(f.j, '$.filing.correction.correctedFilingId') AS BIGINT) END AS corrected_filing_id
FROM f LEFT JOIN filings p ON p.id = f.parent_filing_id
"""

LOCALIZE_FILING_TIMES_SQL = """
SELECT id AS filing_id,
  CAST(timezone('America/Vancouver', effective_date) AS DATE) AS local_date,
  timezone('America/Vancouver', CAST(CAST(timezone('America/Vancouver', filing_date) AS DATE) + 1 AS TIMESTAMP)) AS next_local_midnight,
  strftime(timezone('America/Vancouver', filing_date), '%B ') || CAST(day(timezone('America/Vancouver', filing_date)) AS VARCHAR)
    || strftime(timezone('America/Vancouver', filing_date), ', %Y at ')
    || CAST(CASE WHEN hour(timezone('America/Vancouver', filing_date)) % 12 = 0 THEN 12
                 ELSE hour(timezone('America/Vancouver', filing_date)) % 12 END AS VARCHAR)
    || strftime(timezone('America/Vancouver', filing_date), ':%M ')
    || lower(strftime(timezone('America/Vancouver', filing_date), '%p')) || ' Pacific time' AS report_string
FROM filings WHERE filing_date IS NOT NULL
"""

EXPLODE_LEGAL_FILINGS_SQL = """
WITH f AS (SELECT id, filing_json AS j FROM filings WHERE json_valid(filing_json)),
k AS (SELECT id, j, unnest(json_keys(j, '$.filing')) AS section, generate_subscripts(json_keys(j, '$.filing'), 1) AS i
      FROM f WHERE json_type(j, '$.filing') = 'OBJECT'),
s AS (SELECT id, j, section, min(i) AS i FROM k
      WHERE section IN ('affidavit', 'alteration', 'annualReport', 'changeOfAddress', 'changeOfDirectors',
        'changeOfName', 'changeOfRegistration', 'conversion', 'correction', 'courtOrder', 'dissolution',
        'incorporationApplication', 'registrarsNotation', 'registrarsOrder', 'registration',
        'specialResolution', 'transition')
        AND json_type(json_extract(j, '$.filing'), '$."' || section || '"') = 'OBJECT'
        AND json_keys(json_extract(j, '$.filing'), '$."' || section || '"') <> []
      GROUP BY id, j, section)
SELECT id AS filing_id, CAST(row_number() OVER (PARTITION BY id ORDER BY i) - 1 AS INTEGER) AS position, section,
  CASE WHEN json_type(j, '$.filing.header.name') NOT IN ('OBJECT', 'ARRAY', 'NULL')
       THEN json_extract_string(j, '$.filing.header.name') END AS header_name
FROM s
"""


def _duck_str(path: str) -> str:
    return f"CASE WHEN json_type(j, '{path}') = 'VARCHAR' THEN json_extract_string(j, '{path}') END"


def _duck_date(path: str) -> str:
    s = _duck_str(path)
    return f"CASE WHEN regexp_matches({s}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN TRY_CAST({s} AS DATE) END"


def _duck_ts(path: str) -> str:
    return f"TRY_CAST({_duck_str(path)} AS TIMESTAMPTZ)"


def _duck_text(path: str) -> str:
    return (f"CASE WHEN json_type(j, '{path}') NOT IN ('OBJECT', 'ARRAY', 'NULL') "
            f"THEN json_extract_string(j, '{path}') END")


EXTRACT_FILING_FIELDS_SQL = f"""
WITH f AS (SELECT id, CASE WHEN json_valid(filing_json) THEN filing_json END AS j FROM filings)
SELECT id AS filing_id, {_duck_str('$.filing.header.name')} AS header_name,
  {_duck_date('$.filing.header.date')} AS header_date,
  {_duck_ts('$.filing.header.effectiveDate')} AS header_effective,
  {_duck_str('$.filing.business.legalType')} AS legal_type,
  {_duck_date('$.filing.annualReport.annualReportDate')} AS ar_date,
  {_duck_date('$.filing.annualReport.annualGeneralMeetingDate')} AS agm_date,
  CASE WHEN json_type(j, '$.filing.correction.correctedFilingId') IN ('BIGINT', 'UBIGINT')
       THEN CAST(json_extract(j, '$.filing.correction.correctedFilingId') AS BIGINT) END AS corrected_filing_id,
  CASE WHEN json_type(j, '$.filing.header.legacyIds') = 'ARRAY'
        AND NOT EXISTS (SELECT 1 FROM unnest(json_extract(j, '$.filing.header.legacyIds[*]')) AS t(x)
                        WHERE json_type(x) NOT IN ('BIGINT', 'UBIGINT'))
       THEN CAST(json_extract(j, '$.filing.header.legacyIds') AS BIGINT[]) END AS legacy_ids
FROM f
"""

RESOLVE_EFFECTIVE_DATES_SQL = f"""
WITH f AS (SELECT f.*, CASE WHEN json_valid(f.filing_json) THEN f.filing_json END AS j, b.legal_type
           FROM filings f LEFT JOIN businesses b ON b.id = f.business_id),
h AS (SELECT *, {_duck_str('$.filing.header.name')} AS hn, {_duck_ts('$.filing.header.effectiveDate')} AS he,
        {_duck_ts('$.filing.header.futureEffectiveDate')} AS hf FROM f),
e AS (SELECT *, CASE WHEN hn IN ('incorporationApplication', 'registration') AND hf IS NOT NULL THEN hf
                     WHEN hn = 'changeOfAddress' AND coalesce(legal_type <> 'CP', true)
                     THEN timezone('America/Vancouver',
                                   CAST(CAST(timezone('America/Vancouver', filing_date) AS DATE) + 1 AS TIMESTAMP))
                     ELSE coalesce(he, filing_date) END AS e0 FROM h),
r AS (SELECT id, payment_completion_date AS p,
        CASE WHEN status = 'COMPLETED' AND (e0 IS NULL OR payment_completion_date > e0) THEN payment_completion_date
             ELSE e0 END AS eff FROM e)
SELECT id AS filing_id, eff AS effective_date, coalesce(eff > p, false) AS future_effective FROM r
"""

CLASSIFY_HISTORIC_FILINGS_SQL = f"""
WITH e AS (SELECT business_id, min(filing_date) AS d, min(transaction_id) AS t FROM filings
           WHERE status = 'EPOCH' GROUP BY business_id HAVING count(*) = 1),
f AS (SELECT id, business_id, filing_json AS j FROM filings WHERE json_valid(filing_json)),
c AS (SELECT f.id, e.t,
        coalesce(CAST({_duck_date('$.filing.header.date')} AS TIMESTAMPTZ) < e.d, false) AS before_epoch,
        coalesce({_duck_text('$.filing.header.source')} = 'LEGACY'
                 AND {_duck_text('$.filing.header.date')} < '2019-03-08', false) AS historical_legacy,
        coalesce(json_type(j, '$.filing.header.legacyIds') = 'ARRAY'
                 AND json_array_length(j, '$.filing.header.legacyIds') > 0, false) AS has_ids
      FROM f LEFT JOIN e ON e.business_id = f.business_id)
SELECT id AS filing_id, before_epoch, historical_legacy, before_epoch OR historical_legacy AS skips_validation,
  CASE WHEN before_epoch AND has_ids THEN t END AS epoch_transaction_id
FROM c
"""


CORRECTION_CHAINS_SQL = """
WITH RECURSIVE w(start, cur, depth, path, cyclic, done) AS (
  SELECT id, id, 0, [id], false, false FROM filings WHERE parent_filing_id IS NOT NULL
  UNION ALL
  SELECT w.start,
    CASE WHEN n.nxt IS NULL OR e.id IS NULL OR list_contains(w.path, n.nxt) THEN w.cur ELSE n.nxt END,
    CASE WHEN n.nxt IS NULL OR e.id IS NULL OR list_contains(w.path, n.nxt) THEN w.depth ELSE w.depth + 1 END,
    list_append(w.path, n.nxt),
    coalesce(list_contains(w.path, n.nxt), false),
    n.nxt IS NULL OR e.id IS NULL OR list_contains(w.path, n.nxt)
  FROM w JOIN (SELECT id, parent_filing_id AS nxt FROM filings) n ON n.id = w.cur
  LEFT JOIN (SELECT DISTINCT id FROM filings) e ON e.id = n.nxt
  WHERE NOT w.done)
SELECT start AS filing_id, cur AS final_filing_id, CAST(depth AS INTEGER) AS depth, cyclic FROM w WHERE done
"""
