"""Helpers to compare a Spark result with a DuckDB statement of the same rule."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("businesses", "business_versions", "filings", "parties", "party_role_versions", "address_versions",
          "share_class_versions", "users", "naics_structures", "legacy_events", "legacy_parties", "legacy_corporations", "queue_messages")


def canon(value):
    """A comparable, hashable form of one cell."""
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, (np.floating,)):
        return None if np.isnan(value) else round(float(value), 9)
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (np.bool_,)):
        return bool(value)
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.isoformat()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(value).isoformat()
    if isinstance(value, dt.date):
        return pd.Timestamp(value).isoformat()
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(canon(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(canon(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, canon(v)) for k, v in value.items()))
    if value is pd.NaT:
        return None
    return value


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(canon(v) for v in rec))
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def assert_same(spark_df, sql: str, data_dir: str):
    """Spark result equals the DuckDB result as a multiset of rows."""
    columns = spark_df.columns
    got = sorted((tuple(canon(v) for v in row) for row in spark_df.collect()),
                 key=lambda r: tuple((v is None, str(v)) for v in r))
    expected_pdf = duck(sql, data_dir)
    assert list(expected_pdf.columns) == list(columns), (list(expected_pdf.columns), columns)
    expected = rows_of(expected_pdf, columns)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    mismatches = [(g, e) for g, e in zip(got, expected) if g != e]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"
