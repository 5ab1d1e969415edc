"""Type-2 version tables: current rows and rows visible at a transaction.

A version ``(id, transaction_id)`` is visible at transaction ``T`` when
``transaction_id <= T``, it is not a delete (``operation_type != 2``) and its
``end_transaction_id`` is NULL or greater than ``T``; the current row has a
NULL end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.operators.intervals import levels_for, stab_join

DELETE = 2


def current(versions: DataFrame) -> DataFrame:
    """Current, non-deleted versions."""
    return versions.where(F.col("end_transaction_id").isNull() & (F.col("operation_type") != DELETE))


def txn_levels(*frames_and_columns: tuple[DataFrame, str]) -> int:
    """Block levels spanning the transaction ids of the given columns (one scalar aggregate each)."""
    top = 0
    for df, col in frames_and_columns:
        value = df.agg(F.max(F.col(col))).first()[0]
        if value is not None:
            top = max(top, int(value))
    return levels_for(top)


def visible_at(
    probes: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    probe_txn: str,
    levels: int,
) -> DataFrame:
    """Every (probe, version) pair with equal ``keys`` where the version is visible at ``probe_txn``."""
    live = versions.where(F.col("operation_type") != DELETE).withColumnRenamed("transaction_id", "__lo")
    pairs = stab_join(probes, live, keys, probe_txn, "__lo", "end_transaction_id", levels)
    return pairs.withColumnRenamed("__lo", "version_txn")
