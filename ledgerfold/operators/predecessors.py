"""The latest earlier row whose key is also lower: a search by two orders that may disagree.

Rows of an owner (a business) are numbered by time. Over these numbers lies a tree
whose nodes hold the lowest key below each of their 64 children. A row walks up the
tree until an earlier child holds a lower key, then down into the last such child
each time. So a row is copied once for each level, log64 of the longest history, and
never meets the whole past of its owner, however its keys and times are arranged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.operators.numbering import sequence_number
from ledgerfold.session import ensure_checkpoint_dir

BITS = 6
CHILDREN = 1 << BITS


def _last_lower(key: Column, children: int | Column = CHILDREN) -> Column:
    """Place of the last of a node's first ``children`` whose lowest key is under ``key``; null if there is none."""
    return F.array_max(F.transform(F.slice("lowest", 1, children), lambda low, place: F.when(low < key, place)))


def _parents(lowest: DataFrame, owner: str) -> DataFrame:
    """Nodes over the rows (owner, place, low), whose places run from 0 without a gap."""
    children = F.array_sort(F.collect_list(F.struct("place", "low")))  # at most 64
    return (lowest.groupBy(owner, F.shiftright("place", BITS).alias("node")).agg(children.alias("c"))
            .select(owner, "node", F.col("c.low").alias("lowest")))


def latest_with_lower_key(rows: DataFrame, owner: str, at: str, key: str, candidate: Column, out: str) -> DataFrame:
    """(``key``, ``out``) for each row: the key of the latest candidate of its owner with an earlier time and a lower key.

    Keys are unique integers. Of candidates at the same time the highest key counts.
    Rows without an owner or a time have no predecessor (``out`` is null) and are none.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    placed = F.col(owner).isNotNull() & F.col(at).isNotNull()
    # Each row searches; candidates are found as well. Searches come before the candidates of their own time.
    roles = F.explode(F.when(candidate, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))).alias("role")
    numbered = sequence_number(rows.where(placed).select(owner, at, key, roles), [owner], F.to_date(at),
                               [F.col(at), F.col("role"), F.col(key)], "place", F.col("role") == 1).drop(at).checkpoint()
    longest = numbered.agg(F.max("place")).first()[0] or 0
    depth = max(1, -(-int(longest + 1).bit_length() // BITS))

    levels = [_parents(numbered.where("role = 1").select(owner, "place", F.col(key).alias("low")), owner)]
    while len(levels) < depth:
        levels.append(_parents(levels[-1].select(owner, F.col("node").alias("place"), F.array_min("lowest").alias("low")), owner))
    tree = levels[0].withColumn("level", F.lit(1))
    for number, nodes in enumerate(levels[1:], 2):
        tree = tree.unionByName(nodes.withColumn("level", F.lit(number)))

    up = (numbered.where("role = 0").withColumn("level", F.explode(F.sequence(F.lit(1), F.lit(depth))))
          .withColumn("node", F.expr(f"shiftright(place, {BITS} * level)"))
          .withColumn("before", F.expr(f"cast(shiftright(place, {BITS} * (level - 1)) & {CHILDREN - 1} as int)")))
    met = up.join(tree, [owner, "level", "node"], "left").withColumn("child", _last_lower(F.col(key), F.col("before")))
    turn = F.struct("level", (F.col("node") * CHILDREN + F.col("child")).alias("node"), F.get("lowest", F.col("child")).alias("low"))
    turned = met.groupBy(owner, key).agg(F.min(F.when(F.col("child").isNotNull(), turn)).alias("t")).select(owner, key, "t.*").checkpoint()

    found = turned.where("level = 1 or level is null").select(key, F.col("low").alias(out))
    down = None
    for level in range(depth, 1, -1):
        here = turned.where(F.col("level") == level).select(owner, key, "node")
        down = here if down is None else down.unionByName(here)
        down = down.join(levels[level - 2], [owner, "node"]).withColumn("child", _last_lower(F.col(key))).select(
            owner, key, (F.col("node") * CHILDREN + F.col("child")).alias("node"), F.get("lowest", F.col("child")).alias("low"))
        if level == 2:
            found = found.unionByName(down.select(key, F.col("low").alias(out)))
        else:
            down = down.drop("low")
    return found.unionByName(rows.where(~placed).select(key, F.lit(None).cast("bigint").alias(out)))
