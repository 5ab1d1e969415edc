"""What a correction changed: (path, old, new) differences against the corrected filing, and
flags per office, party, share class and series.

Bodies are open-ended JSON, so the recursive comparison runs as a small
Arrow-batched Python helper on each (correction, original) pair; the pairing
itself is a Spark join on the corrected filing id.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ledgerfold.functions.json_body import get_int, parse_body
from ledgerfold.sources.tables import Tables

IGNORED_KEYS = ("header", "business", "correction")
DIFF_TYPE = "array<struct<path: string, old: string, new: string>>"


def _diff_functions():
    """Build the diff helpers as closures, so a Python worker receives them by value and needs
    nothing but the standard library."""

    def dump(value) -> str | None:
        return None if value is None else json.dumps(value, sort_keys=True, ensure_ascii=False)

    def walk(old, new, path: str, out: list) -> None:
        if isinstance(old, dict) and isinstance(new, dict):
            for key in list(new.keys()) + [k for k in old.keys() if k not in new]:
                walk(old.get(key), new.get(key), f"{path}/{key}", out)
        elif isinstance(old, list) and isinstance(new, list):
            def key_of(item, i):
                return ("id", item["id"]) if isinstance(item, dict) and "id" in item else ("pos", i)
            old_by = {key_of(x, i): x for i, x in enumerate(old)}
            new_keys = set()
            for i, item in enumerate(new):
                k = key_of(item, i)
                new_keys.add(k)
                if k in old_by:
                    walk(old_by[k], item, f"{path}/{i}", out)
                else:
                    out.append((path, None, dump(item)))
            for k, item in old_by.items():
                if k not in new_keys:
                    out.append((path, dump(item), None))
        elif old != new:
            out.append((path, dump(old), dump(new)))

    def diff_bodies(original: str | None, correction: str | None) -> list[tuple]:
        """Differences of the correction's sections from the original's, ignoring header, business and correction."""
        try:
            old = (json.loads(original) or {}).get("filing", {}) if original else {}
            new = (json.loads(correction) or {}).get("filing", {}) if correction else {}
        except (ValueError, AttributeError):
            return []
        if not isinstance(old, dict) or not isinstance(new, dict):
            return []
        out: list = []
        for key in list(new.keys()) + [k for k in old.keys() if k not in new]:
            if key not in IGNORED_KEYS:
                walk(old.get(key), new.get(key), f"/filing/{key}", out)
        return out

    return diff_bodies


diff_bodies = _diff_functions()


def _diff_udf():
    diff = _diff_functions()

    def diff_pairs(original: pd.Series, correction: pd.Series) -> pd.Series:
        return pd.Series([[{"path": p, "old": o, "new": n} for p, o, n in diff(a, b)]
                          for a, b in zip(original, correction)])

    return pandas_udf(diff_pairs, DIFF_TYPE)


def correction_diffs(filings: DataFrame) -> DataFrame:
    """(path, old, new) for each correction against the filing it corrects."""
    corr = filings.where(F.col("filing_type") == "correction").select(
        F.col("id").alias("correction_id"), F.col("filing_json").alias("new_json"),
        get_int(parse_body("filing_json"), "$.filing.correction.correctedFilingId").alias("original_id"))
    orig = filings.select(F.col("id").alias("original_id"), F.col("filing_json").alias("old_json"))
    pairs = corr.join(orig, "original_id")
    return (pairs.select("correction_id", "original_id", F.explode(_diff_udf()("old_json", "new_json")).alias("d"))
            .select("correction_id", "original_id", "d.path", "d.old", "d.new"))


def corrected_section_flags(filings: DataFrame) -> DataFrame:
    """Which offices, parties, share classes and series a correction changed, added or removed.

    ``item`` is an office's type or the place of a changed element in its list; an element that was added
    or removed as a whole is named by its own id, or by its name if it has none.
    """
    d = correction_diffs(filings)
    kind = (F.when(F.col("path").rlike("/series(/|$)"), "series")
            .when(F.col("path").rlike("/shareClasses(/|$)"), "share_class")
            .when(F.col("path").rlike("/parties(/|$)"), "party")
            .when(F.col("path").rlike("/offices/"), "office"))
    item = (F.when(kind == "office", F.regexp_extract("path", r"/offices/([^/]+)", 1))
            .when(kind == "party", F.regexp_extract("path", r"/parties/?([0-9]*)", 1))
            .when(kind == "share_class", F.regexp_extract("path", r"/shareClasses/?([0-9]*)", 1))
            .when(kind == "series", F.regexp_extract("path", r"/shareClasses/([0-9]+/series/?[0-9]*)", 1)))
    element = F.coalesce("new", "old")
    own_name = F.coalesce(*[F.get_json_object(element, f"$.{k}") for k in ("id", "officer.id", "name")], F.lit(""))
    item = F.when(F.col("path").rlike("/(parties|shareClasses|series)$"), F.concat(item, own_name)).otherwise(item)
    # A NULL on one side against '' or false on the other is not a change.
    trivial = (F.col("old").isNull() & F.col("new").isin('""', "false")) | (
        F.col("new").isNull() & F.col("old").isin('""', "false"))
    return (d.where(kind.isNotNull() & ~trivial)
            .groupBy("correction_id", kind.alias("kind"), item.alias("item"))
            .agg(F.lit(True).alias("corrected"),
                 F.max(F.col("new").isNull() & F.col("old").isNotNull()).alias("removed")))


def run_correction_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    return correction_diffs(Tables(spark, data_dir).filings)


def run_corrected_section_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return corrected_section_flags(Tables(spark, data_dir).filings)
