"""Folding changes of keyed lists into the time each element was in force.

A list belongs to an owner (a business and a kind of element). A change sets an
element, ends one, or replaces the whole list. An element is in force from the
change that sets it to the next change of the same element or the next
replacement of its list, whichever comes first. Both are found by numbering
changes in day buckets and joining each with the following number, so an owner
with a very long history is never sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.operators.numbering import sequence_number

SET, END, REPLACE = "SET", "END", "REPLACE"


def in_force(changes: DataFrame, owner: Sequence[str], at: str, cause: str) -> DataFrame:
    """Every element that ``changes`` set, with the change that ended it in ``until`` (null: still in force).

    ``changes`` has the owner columns, ``element``, ``op``, the time ``at``, the unique
    ``cause`` (a filing id, which orders equal times), and any payload columns. None
    of the owner columns may be null. Changes without a time come first. Of the
    changes that one cause makes to a list, its replacement counts first, and
    setting an element wins over ending it. ``until`` is a struct of ``at`` and ``cause``.
    """
    day = F.coalesce(F.to_date(at), F.lit("0001-01-01").cast("date"))
    replaces = F.col("op") == REPLACE
    once = [*owner, "element", cause]
    ranked = changes.withColumn("__rank", F.when(replaces, 0).when(F.col("op") == END, 1).otherwise(2))
    payload = F.struct("__rank", *[c for c in changes.columns if c not in once])
    ranked = ranked.groupBy(*once).agg(F.max_by(payload, "__rank").alias("__c")).select(*once, "__c.*")
    ranked = sequence_number(ranked, owner, day, [F.col(at), F.col(cause), F.col("__rank")], "__lists", F.col("op") == REPLACE)
    following = F.struct(F.col(at).alias("at"), F.col(cause).alias("cause"))
    lists = ranked.where(replaces).select(*owner, "__lists", following.alias("__replaced"))
    single = sequence_number(ranked.where(~replaces), [*owner, "element"], day, [F.col(at), F.col(cause)], "__n")
    later = single.select(*owner, "element", (F.col("__n") - 1).alias("__n"), following.alias("__changed"))
    found = single.where(F.col("op") == SET).join(later, [*owner, "element", "__n"], "left").join(lists, [*owner, "__lists"], "left")
    return found.withColumn("until", F.least("__changed", "__replaced")).drop("op", "__rank", "__n", "__lists", "__changed", "__replaced")
