"""Fixed schemas of the registry tables and a typed Parquet scan.

Schemas are declared, never inferred: a drifted file fails loudly instead of
silently changing a column type. Registry timestamps are UTC instants
(``TIMESTAMP``); the legacy registry's ``*_dt``/``*_timestmp`` columns are naive
Pacific-standard wall-clock values (``TIMESTAMP_NTZ``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_BUSINESS_COLUMNS = """
    id BIGINT, identifier STRING, legal_name STRING, legal_type STRING, state STRING,
    state_filing_id BIGINT, founding_date TIMESTAMP, dissolution_date TIMESTAMP,
    last_ar_date TIMESTAMP, last_agm_date TIMESTAMP, last_ar_year INT,
    last_coa_date TIMESTAMP, last_cod_date TIMESTAMP, last_modified TIMESTAMP,
    last_ledger_timestamp TIMESTAMP, fiscal_year_end_date TIMESTAMP, tax_id STRING,
    association_type STRING, restriction_ind BOOLEAN, admin_freeze BOOLEAN,
    naics_key STRING, naics_code STRING, naics_description STRING
"""

_VERSION_COLUMNS = "transaction_id BIGINT, end_transaction_id BIGINT, operation_type INT"

_LEGACY_ADDRESS = """STRUCT<addr_id: BIGINT, addr_line_1: STRING, addr_line_2: STRING,
    addr_line_3: STRING, city: STRING, province: STRING, country_typ_cd: STRING,
    postal_cd: STRING, address_format_type: STRING>"""

#: The legacy events between which a row held; without an end it still does.
_OPEN = "start_event_id: BIGINT, end_event_id: BIGINT"

SCHEMAS: dict[str, str] = {
    "businesses": _BUSINESS_COLUMNS,
    "business_versions": _BUSINESS_COLUMNS + ", " + _VERSION_COLUMNS,
    "filings": """
        id BIGINT, business_id BIGINT, filing_type STRING, status STRING, source STRING,
        filing_date TIMESTAMP, effective_date TIMESTAMP, completion_date TIMESTAMP,
        payment_id STRING, payment_status_code STRING, payment_completion_date TIMESTAMP,
        transaction_id BIGINT, parent_filing_id BIGINT, submitter_id BIGINT,
        submitter_roles STRING, paper_only BOOLEAN, legacy_only BOOLEAN,
        deletion_locked BOOLEAN, court_order_file_number STRING, court_order_date TIMESTAMP,
        court_order_effect_of_order STRING, order_details STRING, filing_json STRING,
        meta_data STRING, tech_correction_json STRING
    """,
    "parties": """
        id BIGINT, party_type STRING, first_name STRING, middle_initial STRING,
        last_name STRING, title STRING, organization_name STRING, identifier STRING,
        tax_id STRING, email STRING, delivery_address_id BIGINT, mailing_address_id BIGINT
    """,
    "party_role_versions": """
        id BIGINT, business_id BIGINT, filing_id BIGINT, party_id BIGINT, role STRING,
        appointment_date TIMESTAMP, cessation_date TIMESTAMP, """ + _VERSION_COLUMNS,
    "address_versions": """
        id BIGINT, business_id BIGINT, office_id BIGINT, office_type STRING,
        address_type STRING, street STRING, street_additional STRING, city STRING,
        region STRING, country STRING, postal_code STRING, delivery_instructions STRING, """
    + _VERSION_COLUMNS,
    "share_class_versions": """
        id BIGINT, business_id BIGINT, name STRING, priority INT, max_share_flag BOOLEAN,
        max_shares BIGINT, par_value_flag BOOLEAN, par_value DOUBLE, currency STRING,
        special_rights_flag BOOLEAN,
        series ARRAY<STRUCT<id: BIGINT, name: STRING, priority: INT, max_share_flag: BOOLEAN,
                            max_shares: BIGINT, special_rights_flag: BOOLEAN>>, """
    + _VERSION_COLUMNS,
    "users": """
        id BIGINT, username STRING, firstname STRING, lastname STRING, email STRING,
        creation_date TIMESTAMP
    """,
    "naics_structures": """
        id BIGINT, naics_key STRING, level INT, code STRING, year INT, version INT,
        class_title STRING, class_definition STRING,
        elements ARRAY<STRUCT<id: BIGINT, code: STRING, element_type: STRING,
                              element_description: STRING>>
    """,
    "legacy_events": """
        event_id BIGINT, corp_num STRING, corp_type_cd STRING, bn_15 STRING,
        event_type_cd STRING, event_timestmp TIMESTAMP_NTZ, filing_type_cd STRING,
        effective_dt TIMESTAMP_NTZ, period_end_dt TIMESTAMP_NTZ, agm_date TIMESTAMP_NTZ,
        nr_num STRING
    """,
    "legacy_parties": f"""
        corp_party_id BIGINT, corp_num STRING, party_typ_cd STRING, start_event_id BIGINT,
        end_event_id BIGINT, appointment_dt TIMESTAMP_NTZ, cessation_dt TIMESTAMP_NTZ,
        first_nme STRING, middle_nme STRING, last_nme STRING, business_nme STRING,
        email_address STRING, mailing_addr {_LEGACY_ADDRESS}, delivery_addr {_LEGACY_ADDRESS}
    """,
    "name_requests": """
        id BIGINT, nr_number STRING, request_type_cd STRING, state STRING, consent_flag STRING,
        expiration_date TIMESTAMP, names ARRAY<STRUCT<name: STRING, state: STRING>>
    """,
    "comments": """
        id BIGINT, business_id BIGINT, filing_id BIGINT, author_id BIGINT, text STRING, timestamp TIMESTAMP
    """,
    "tax_authority_responses": """
        id BIGINT, business_id BIGINT, request_type STRING, filing_id BIGINT, attempted_at TIMESTAMP,
        acknowledged BOOLEAN
    """,
    "legacy_corporations": f"""
        corp_num STRING, corp_type_cd STRING, recognition_dts TIMESTAMP_NTZ, can_jur_typ_cd STRING,
        othr_juris_desc STRING, last_agm_date TIMESTAMP_NTZ, business_start_date TIMESTAMP_NTZ,
        naics_code STRING, naics_description STRING,
        states ARRAY<STRUCT<corp_state_id: BIGINT, state_typ_cd: STRING, {_OPEN}>>,
        names ARRAY<STRUCT<corp_name_id: BIGINT, corp_name_typ_cd: STRING, corp_nme: STRING, {_OPEN}>>,
        offices ARRAY<STRUCT<office_id: BIGINT, office_typ_cd: STRING, mailing_addr: {_LEGACY_ADDRESS},
                             delivery_addr: {_LEGACY_ADDRESS}, {_OPEN}>>,
        share_classes ARRAY<STRUCT<share_class_id: BIGINT, class_nme: STRING, currency_typ_cd: STRING,
            max_share_ind: STRING, share_quantity: BIGINT, par_value_ind: STRING, par_value_amt: DOUBLE,
            spec_rights_ind: STRING, series: ARRAY<STRUCT<series_id: BIGINT, series_nme: STRING,
            max_share_ind: STRING, share_quantity: BIGINT, spec_right_ind: STRING>>, {_OPEN}>>,
        resolutions ARRAY<STRUCT<resolution_id: BIGINT, resolution_dt: TIMESTAMP_NTZ, {_OPEN}>>,
        restrictions ARRAY<STRUCT<restriction_id: BIGINT, restriction_ind: STRING, {_OPEN}>>
    """,
    "queue_messages": """
        message_id STRING, subject STRING, payload STRING, published_at TIMESTAMP,
        received_at TIMESTAMP, delivery_count INT
    """,
}


def schema_of(name: str) -> str:
    """DDL of a registry table."""
    return " ".join(SCHEMAS[name].split())


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one registry table with its declared schema.

    Catalyst prunes the columns a job never touches and pushes its filters
    into the Parquet reader, so callers select nothing by hand.
    """
    return spark.read.schema(schema_of(name)).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, data_dir).filings`` scans on first use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]
