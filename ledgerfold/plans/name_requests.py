"""Requests to use a company name, and the filings and businesses they concern."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.functions.json_body import KNOWN_SECTIONS, get_str, may_have_keys, parse_body
from ledgerfold.functions.names import is_blank
from ledgerfold.sources.tables import Tables

#: State of the name that a request in each approved state grants.
GRANTED = {"APPROVED": "APPROVED", "CONDITIONAL": "CONDITION"}


def judged_requests(name_requests: DataFrame) -> DataFrame:
    """Each request with ``consumable``, ``consent_required``, ``consent_received`` and ``approved_name``.

    An approved request can be used. A conditional one can once consent has been
    received (flag R) or is not needed (N or blank). The approved name is the first
    one in the state that the request's state grants.
    """
    approved, conditional, flag = F.col("state") == "APPROVED", F.col("state") == "CONDITIONAL", F.col("consent_flag")
    free = (flag == "N") | is_blank(flag)
    granted = F.create_map(*(F.lit(x) for pair in GRANTED.items() for x in pair))
    named = F.filter("names", lambda n: n["state"] == F.try_element_at(granted, F.col("state")))
    return name_requests.select(
        "*", F.coalesce(approved | (conditional & (free | (flag == "R"))), F.lit(False)).alias("consumable"),
        F.when(conditional, ~free).alias("consent_required"), F.when(conditional & ~free, flag == "R").alias("consent_received"),
        F.try_element_at(named, F.lit(1))["name"].alias("approved_name"))


def requests_named_by(filings: DataFrame) -> DataFrame:
    """(filing_id, business_id, effective_date, section, nr_number, legal_name) of every section that names a request."""
    v = F.col("__body")

    def one(section: str) -> Column:
        path = f"$.filing.{section}.nameRequest"
        return F.struct(F.lit(section).alias("section"), F.trim(get_str(v, f"{path}.nrNumber")).alias("nr_number"), get_str(v, f"{path}.legalName").alias("legal_name"))

    named = F.filter(F.array(*map(one, KNOWN_SECTIONS)), lambda n: ~is_blank(n["nr_number"]))
    read = filings.where(may_have_keys("filing_json", "nrNumber")).withColumn("__body", parse_body("filing_json"))
    return read.select(F.col("id").alias("filing_id"), "business_id", "effective_date", F.inline(named))


def name_request_status(filings: DataFrame, name_requests: DataFrame) -> DataFrame:
    """Whether the request that each filing names can be used, for which name, and whether it had expired.

    Of requests with the same number, the newest (largest id) counts. A request has
    expired if it says so, or if its expiry lies before the filing took effect. A
    filing that names an unknown number has no ``request_id`` and is not consumable.
    """
    newest = name_requests.groupBy(F.trim("nr_number").alias("nr_number")).agg(
        F.max_by(F.struct(*(c for c in name_requests.columns if c != "nr_number")), "id").alias("r"))
    judged = judged_requests(newest.select("nr_number", "r.*"))
    expired = (F.col("state") == "EXPIRED") | F.coalesce(F.col("expiration_date") < F.col("effective_date"), F.lit(False))
    return requests_named_by(filings).join(judged, "nr_number", "left").select(
        "filing_id", "business_id", "section", "nr_number", F.col("id").alias("request_id"), "state", "request_type_cd",
        F.coalesce("consumable", F.lit(False)).alias("consumable"), "consent_required", "consent_received", "approved_name",
        F.coalesce(F.upper(F.trim("approved_name")) == F.upper(F.trim("legal_name")), F.lit(False)).alias("same_name"), "expiration_date", expired.alias("expired"))


def run_name_request_status(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return name_request_status(t.filings, t.name_requests)
