"""Removal of lines that many sites share: licence notes, menus, copied passages.

A line's spread is the number of distinct sites that carry it. HyperLogLog
sketches, merged by aggregation, estimate it for all lines at once; only lines
whose estimate lies near the threshold get an exact count. Many short lines are
sentences of a word or two that recur by chance, so a shared short line counts as
part of a menu or notice only next to another shared line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.llm.tables import free_name, kept, numbered, read

LEAST_SITES = 10
LEAST_CHARACTERS = 15
SKETCH_BITS = 10  # 1,024 registers: a standard error of 3.3 %
MARGIN = 0.15  # between estimate and threshold, where exact counts decide; over four standard errors


def line_hash(line: Column) -> Column:
    """Hash of a line without its outer blanks, null if nothing else is in it."""
    line = F.trim(line)
    return F.when(line != "", F.xxhash64(line))


def shared_lines(lines: DataFrame, least_sites: int) -> DataFrame:
    """(line, first) of the lines on ``least_sites`` sites or more; ``first`` is the smallest row that has them.

    ``lines`` has row, site and line (its hash).
    """
    spread = lines.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sites"), F.min("row").alias("first"))
    estimated = kept(
        spread.select("line", "first", F.hll_sketch_estimate("sites").alias("sites")).where(F.col("sites") >= least_sites * (1 - MARGIN)),
        "line-spread",
    )
    near = estimated.where(F.col("sites") <= least_sites * (1 + MARGIN)).select("line")
    exact = lines.where("site is not null").select("line", "site").distinct().join(near, "line", "left_semi")
    exact = exact.groupBy("line").count().where(F.col("count") >= least_sites).select("line")
    sure = estimated.where(F.col("sites") > least_sites * (1 + MARGIN)).select("line")
    return kept(estimated.join(sure.union(exact), "line", "left_semi").select("line", "first"), "shared-lines")


def without_shared_lines(
    docs: DataFrame, site: str = "source", least_sites: int = LEAST_SITES, least_characters: int = LEAST_CHARACTERS, removed: str | None = None, keep_emptied: bool = True
) -> DataFrame:
    """``docs`` with shared lines taken out of ``text``, all other columns and rows as they are.

    Shared lines under ``least_characters`` go only where the line before or after is shared too.
    A shared line stays in the first row that has it, so nothing vanishes from the
    collection. Rows without a site count for no site. Null texts stay null; a text
    of shared lines only becomes empty or, without ``keep_emptied``, its row goes.
    ``removed`` names a column for the number of lines taken out.
    """
    key, shared, own = (free_name(docs, name) for name in ("row", "shared", "own"))
    keyed = numbered(docs, key)
    hashes = F.transform(F.split("text", "\n"), line_hash)
    lines = keyed.select(F.col(key).alias("row"), F.col(site).cast("string").alias("site"), F.explode(F.array_distinct(hashes)).alias("line"))
    lines = lines.where("line is not null")
    found = lines.select("row", "line").join(shared_lines(lines, least_sites), "line")
    found = found.groupBy("row").agg(F.collect_set("line").alias(shared), F.collect_set(F.expr("if(row = first, line, null)")).alias(own))
    joined = keyed.join(found.where(F.size(shared) > F.size(own)).withColumnRenamed("row", key), key, "left")

    def among(line: Column, known: str) -> Column:
        return F.coalesce(F.array_contains(known, line_hash(line)), F.lit(False))

    def remaining(before: Column) -> Column:
        def goes(line: Column, i: Column) -> Column:
            part = (F.length(F.trim(line)) >= least_characters) | among(F.get(before, i - 1), shared) | among(F.get(before, i + 1), shared)
            return among(line, shared) & ~among(line, own) & part

        return F.filter(before, lambda line, i: ~goes(line, i))

    before = F.split("text", "\n")
    after = F.transform(F.array(before), remaining)[0]  # splits the text once, not for every line
    columns = [F.when(F.col(shared).isNull(), F.col("text")).otherwise(F.array_join(after, "\n")).alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    if removed:
        columns.append(F.when(F.col(shared).isNull(), 0).otherwise(F.size(before) - F.size(after)).alias(removed))
    if not keep_emptied:
        joined = joined.where(F.col(shared).isNull() | F.exists(after, lambda line: F.trim(line) != ""))
    return joined.select(columns)


def run_documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without lines that ten or more sources share, and how many lines went."""
    docs = read(spark, folder, "documents").select("doc_id", "source", "text")
    return without_shared_lines(docs, removed="removed_lines")
