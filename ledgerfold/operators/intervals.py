"""Interval and as-of joins expressed as equi-joins over dyadic blocks.

Spark has no native range or as-of join. Joining on the entity key with a
range residual compares every probe with every row of the same entity, which
is quadratic for a hot entity. Instead, positions (transaction ids, epoch
seconds) are placed in a binary hierarchy of blocks: level ``l`` splits the
axis into blocks of ``2**l`` positions.

* An interval ``[lo, hi)`` is covered by at most two blocks per level (its
  canonical cover); a point lies in exactly one block per level (its
  ancestors). A point is inside the interval exactly when one of its
  ancestors is one of the interval's cover blocks, and then for exactly one of
  them, so ``stab_join`` is an equi-join on (key, level, block) that emits
  only true matches.
* For predecessor/successor queries, every row contributes to the aggregate
  of each of its ancestor blocks (a map-side-combined ``max``/``min``), and a
  probe looks up the cover of ``[0, pos)`` or ``(pos, top)``.

Most keys have a short history, which needs no hierarchy. So blocks are split
only while they hold more than ``FEW`` rows of a key: the smallest blocks of a
key, its leaves, are as wide as that allows, and a key with few rows has the whole
axis as its only leaf. Positions inside a leaf are compared one by one. A row of
such a key is copied once, one of a hot key once for each level above its leaves,
and a hot key is spread across many (level, block) groups.

Both sides of these joins grow with the tables. Spark would take them for as small
as the files they come from and send them to every executor, so they ask for a
merge join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.session import ensure_checkpoint_dir

BLOCK = "__blk"


# Microseconds from 0001-01-01 to the Unix epoch: positions start with the first timestamp, so they are never negative.
_EPOCH_OFFSET_MICROS = 62135596800 * 1_000_000
TIME_LEVELS = 59


def time_position(ts: Column) -> Column:
    """Non-negative microsecond position of a timestamp (any from year 1 to 9999)."""
    return F.unix_micros(ts) + F.lit(_EPOCH_OFFSET_MICROS)


def levels_for(max_position: int) -> int:
    """Number of levels so that every position in [0, max_position + 1] fits below the root."""
    levels = max(1, int(max_position + 2).bit_length())
    if levels > 61:
        raise ValueError("positions must stay below 2**61")
    return levels


LEVEL = "__lvl"
LEAF = "__leaf"
FEW = 64
_LEAF_STEP = 4


def with_leaves(rows: DataFrame, keys: Sequence[str], positions: Column, levels: int,
                *frames: DataFrame) -> list[DataFrame]:
    """``frames`` with ``LEAF``: the level of their key's smallest blocks, none with over ``FEW`` of ``rows``' positions.

    ``positions`` is an array. Keys with more equal positions than that get level 0.
    """
    points = (rows.select(*keys, F.explode(positions).alias("__pos")).dropna().groupBy(*keys, "__pos")
              .agg(F.count("*").alias("__n")))
    busy = points.groupBy(*keys).agg(F.sum("__n").alias("__all")).where(F.col("__all") > FEW).drop("__all")
    # A row for each key with over FEW positions, so far shorter than the table.
    blocks = (points.join(F.broadcast(busy), list(keys))
              .withColumn(LEAF, F.explode(F.sequence(F.lit(0), F.lit(levels), F.lit(_LEAF_STEP))))
              .groupBy(*keys, LEAF, F.expr(f"shiftright(__pos, {LEAF})").alias(BLOCK)).agg(F.sum("__n").alias("__n")))
    fullest = blocks.groupBy(*keys, LEAF).agg(F.max("__n").alias("__n"))
    # Every frame joins the leaves. Found once, they don't add their steps to each plan that holds the frames several times.
    ensure_checkpoint_dir(rows.sparkSession)
    leaves = fullest.groupBy(*keys).agg(F.coalesce(F.max(F.when(F.col("__n") <= FEW, F.col(LEAF))), F.lit(0)).alias(LEAF)).checkpoint()
    return [df.join(F.broadcast(leaves), list(keys), "left").withColumn(LEAF, F.coalesce(LEAF, F.lit(levels)))
            for df in frames]


def with_ancestors(df: DataFrame, pos: str, levels: int) -> DataFrame:
    """One row per level from the leaf up, with the block holding position ``pos`` (a SQL expression) at that level."""
    return (df.withColumn(LEVEL, F.explode(F.sequence(F.col(LEAF), F.lit(levels))))
            .withColumn(BLOCK, F.expr(f"shiftright({pos}, {LEVEL})")))


def with_cover(df: DataFrame, lo: str, hi: str, levels: int, own: str | None = None) -> DataFrame:
    """One row per block of the canonical cover of the leaves from ``lo`` up to, without, ``hi`` (SQL expressions).

    At each level only the first and the last block fully inside the interval
    can belong to the cover, and only when their parent block is not inside.
    Rows are generated with a plain ``explode`` and filtered with arithmetic,
    so the whole step stays in generated code. The leaf ``own``, if given, comes on top, at level -1.
    """
    hi_c = f"least({hi}, shiftleft(1L, {levels} - {LEAF}))"
    x = df.withColumn("__i", F.explode(F.expr(f"sequence({-1 if own else 0}, 2 * ({levels} - {LEAF}) + 1)")))
    lv = "CAST(__i DIV 2 AS INT)"
    first = f"shiftright(({lo}) + (shiftleft(1L, {lv}) - 1), {lv})"
    end = f"shiftright({hi_c}, {lv})"
    p_first = f"shiftright(({lo}) + (shiftleft(1L, {lv} + 1) - 1), {lv} + 1)"
    p_end = f"shiftright({hi_c}, {lv} + 1)"
    j = f"IF(__i % 2 = 0, {first}, {end} - 1)"
    keep = (f"({j}) >= {first} AND ({j}) < {end} AND (__i % 2 = 0 OR {end} - 1 <> {first}) "
            f"AND NOT (shiftright({j}, 1) >= {p_first} AND shiftright({j}, 1) < {p_end})")
    level = f"{LEAF} + {lv}"
    if own:
        level, j, keep = f"IF(__i < 0, -1, {level})", f"IF(__i < 0, {own}, {j})", f"__i < 0 OR ({keep})"
    return x.where(F.expr(keep)).withColumn(LEVEL, F.expr(level)).withColumn(BLOCK, F.expr(j)).drop("__i")


def stab_join(
    probes: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    probe_pos: str,
    row_lo: str,
    row_hi: str,
    levels: int,
) -> DataFrame:
    """Pairs (probe, row) with equal ``keys`` and ``row_lo <= probe_pos < row_hi``.

    ``row_hi`` may be NULL for an open interval. Both inputs keep all their
    columns; column names other than ``keys`` must not collide.
    """
    ends = F.array(F.col(row_lo).cast("bigint"), F.col(row_hi).cast("bigint"))
    p, r = with_leaves(rows, keys, ends, levels, probes, rows)
    r = with_cover(r, f"shiftright(`{row_lo}`, {LEAF})",
                   f"shiftright(coalesce(`{row_hi}`, shiftleft(1L, {levels})) - 1, {LEAF}) + 1", levels)
    p = with_ancestors(p, f"`{probe_pos}`", levels)
    inside = (F.col(row_lo) <= F.col(probe_pos)) & (F.col(row_hi).isNull() | (F.col(probe_pos) < F.col(row_hi)))
    return p.drop(LEAF).join(r.drop(LEAF).hint("merge"), [*keys, LEVEL, BLOCK]).where(inside).drop(LEVEL, BLOCK)


def _extremes(
    probes: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    probe_key: Sequence[str],
    probe_pos: str,
    row_pos: str,
    payloads: dict[str, Column],
    levels: int,
    direction: str,
    inclusive: bool,
) -> DataFrame:
    """``probes`` with the extreme of each payload among the rows on one side of their position."""
    before = direction == "before"
    agg = F.max if before else F.min
    extra = [k for k in keys if k not in probe_key]
    base = probes.select(*probe_key, *extra, F.col(probe_pos).alias("__ppos"))
    values = rows.select(*keys, F.col(row_pos).cast("bigint").alias("__pos"), *[c.alias(n) for n, c in payloads.items()])
    b, v = with_leaves(values, keys, F.array("__pos"), levels, base, values)
    # Whole blocks give their extreme; rows of the probe's own leaf, at level -1, are compared by position.
    per_block = (v.withColumn("__up", F.explode(F.expr(f"sequence(-1, {levels} - {LEAF} - 1)")))
                 .withColumn(LEVEL, F.expr(f"IF(__up < 0, -1, {LEAF} + __up)"))
                 .withColumn(BLOCK, F.expr(f"shiftright(__pos, {LEAF} + greatest(__up, 0))"))
                 .groupBy(*keys, LEVEL, BLOCK, F.expr("IF(__up < 0, __pos, NULL)").alias("__at"))
                 .agg(*[agg(n).alias(n) for n in payloads]))
    own = f"shiftright(__ppos, {LEAF})"
    others = ("0L", own) if before else (f"{own} + 1", f"shiftleft(1L, {levels} - {LEAF})")
    blocks = with_cover(b, *others, levels, own).drop(LEAF)
    side = f"__at {'<' if before else '>'}{'=' if inclusive else ''} __ppos"
    found = (blocks.join(per_block.hint("merge"), [*keys, LEVEL, BLOCK]).where(F.expr(f"__at IS NULL OR {side}"))
             .groupBy(*probe_key).agg(*[agg(n).alias(n) for n in payloads]))
    return probes.join(found, list(probe_key), "left")


def nearest(
    probes: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    probe_key: Sequence[str],
    probe_pos: str,
    row_pos: str,
    payload: Column,
    levels: int,
    direction: str = "before",
    inclusive: bool = False,
    out: str = "nearest",
) -> DataFrame:
    """For each probe, the extreme ``payload`` among rows on one side of its position.

    ``before`` takes the largest ``payload`` among rows with position
    ``< probe_pos`` (``<=`` when inclusive); ``after`` the smallest among rows
    with position ``> probe_pos`` (``>=``). With a payload that starts with the
    row position this is the nearest row; with another payload it is a prefix
    (or suffix) maximum. ``probe_key`` names columns unique per probe. The
    probe gets column ``out`` (NULL when no row qualifies).
    """
    return _extremes(probes, rows, keys, probe_key, probe_pos, row_pos, {out: payload}, levels, direction, inclusive)


def prefix_max(
    probes: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    probe_key: Sequence[str],
    probe_pos: str,
    row_pos: str,
    payloads: dict[str, Column],
    levels: int,
    inclusive: bool = True,
) -> DataFrame:
    """Several prefix maxima in one pass: for each probe and each named payload,
    the largest non-NULL payload among rows with position ``<= probe_pos``
    (``<`` when not inclusive). A payload of ``struct(position, value)`` that is
    NULL where the value is missing gives "last non-NULL value so far".
    """
    return _extremes(probes, rows, keys, probe_key, probe_pos, row_pos, payloads, levels, "before", inclusive)
