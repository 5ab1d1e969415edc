"""Interval joins, as-of lookups and numbering against brute force on made-up rows."""

import random

from pyspark.sql import functions as F

from ledgerfold.operators.intervals import levels_for, nearest, stab_join, with_ancestors, with_leaves


def _random_intervals(rng, n, keys=3, top=200):
    rows = []
    for i in range(n):
        lo = rng.randrange(0, top)
        hi = None if rng.random() < 0.2 else lo + rng.randrange(0, 40)
        rows.append((i, rng.randrange(keys), lo, hi))
    return rows


def test_stab_join_matches_brute_force(spark):
    rng = random.Random(7)
    rows = _random_intervals(rng, 300)
    probes = [(j, rng.randrange(3), rng.randrange(0, 260)) for j in range(200)]
    r = spark.createDataFrame(rows, "row_id int, k int, lo bigint, hi bigint")
    p = spark.createDataFrame(probes, "probe_id int, k int, pos bigint")
    got = {(x.probe_id, x.row_id) for x in stab_join(p, r, ["k"], "pos", "lo", "hi", levels_for(300)).collect()}
    want = {(pid, rid) for pid, pk, pos in probes for rid, rk, lo, hi in rows
            if pk == rk and lo <= pos and (hi is None or pos < hi)}
    assert got == want


def test_nearest_before_and_after_match_brute_force(spark):
    rng = random.Random(11)
    rows = [(rng.randrange(4), rng.randrange(0, 500), i) for i in range(400)]
    probes = [(j, rng.randrange(4), rng.randrange(0, 520)) for j in range(150)]
    r = spark.createDataFrame(rows, "k int, rpos bigint, rid int")
    p = spark.createDataFrame(probes, "probe_id int, k int, pos bigint")
    levels = levels_for(600)
    for direction, inclusive in (("before", False), ("before", True), ("after", False), ("after", True)):
        out = nearest(p, r, ["k"], ["probe_id"], "pos", "rpos", F.struct("rpos", "rid"), levels,
                      direction=direction, inclusive=inclusive)
        got = {x.probe_id: (tuple(x.nearest) if x.nearest else None) for x in out.collect()}
        for pid, pk, pos in probes:
            if direction == "before":
                cands = [(rp, rid) for k, rp, rid in rows if k == pk and (rp <= pos if inclusive else rp < pos)]
                want = max(cands) if cands else None
            else:
                cands = [(rp, rid) for k, rp, rid in rows if k == pk and (rp >= pos if inclusive else rp > pos)]
                want = min(cands) if cands else None
            assert got[pid] == want, (direction, inclusive, pid)


def test_hot_key_interval_join_emits_only_matches(spark):
    # One key holds every row: the join must still produce exactly the true pairs.
    rows = [(i, 0, i, i + 1) for i in range(500)]
    probes = [(j, 0, j) for j in range(500)]
    r = spark.createDataFrame(rows, "row_id int, k int, lo bigint, hi bigint")
    p = spark.createDataFrame(probes, "probe_id int, k int, pos bigint")
    out = stab_join(p, r, ["k"], "pos", "lo", "hi", levels_for(600))
    assert out.count() == 500
    assert out.where(F.col("probe_id") != F.col("row_id")).count() == 0


def test_interval_join_copies_rows_of_short_histories_once(spark):
    # 100 keys with 5 rows each, at positions as far apart as transaction ids are.
    rows = spark.range(500).selectExpr("id % 100 as k", "id * 300000000000000 as lo", "(id + 1) * 300000000000000 as hi")
    with_leaf, = with_leaves(rows, ["k"], F.array("lo", "hi"), 58, rows)
    assert with_ancestors(with_leaf, "lo", 58).count() == 500


def test_nearest_and_interval_join_match_brute_force_over_long_histories_with_bursts(spark):
    rng = random.Random(23)
    # A busy key: half of its rows lie at one position or beside it.
    spots = [rng.choice([10**15, 10**15 + rng.randrange(50), rng.randrange(10**17)]) for _ in range(600)]
    rows = [(i, i % 20 // 19, lo, rng.choice([None, lo, lo + 1, lo + rng.randrange(10**16)])) for i, lo in enumerate(spots)]
    probes = [(j, j % 3 // 2, rng.choice([rng.choice(spots), rng.randrange(10**17)])) for j in range(300)]
    r = spark.createDataFrame(rows, "row_id int, k int, lo bigint, hi bigint")
    p = spark.createDataFrame(probes, "probe_id int, k int, pos bigint")
    levels = levels_for(2 * 10**17)
    got = sorted((x.probe_id, x.row_id) for x in stab_join(p, r, ["k"], "pos", "lo", "hi", levels).collect())
    assert got == sorted((j, i) for j, pk, pos in probes for i, k, lo, hi in rows if pk == k and lo <= pos and (hi is None or pos < hi))
    for direction, inclusive in (("before", False), ("before", True), ("after", False), ("after", True)):
        out = nearest(p, r, ["k"], ["probe_id"], "pos", "lo", F.struct("lo", "row_id"), levels, direction, inclusive)
        for x in out.collect():
            side = [(lo, i) for i, k, lo, _ in rows if k == x.k and (
                lo == x.pos and inclusive or (lo < x.pos if direction == "before" else lo > x.pos))]
            assert (tuple(x.nearest) if x.nearest else None) == ((max if direction == "before" else min)(side) if side else None)


def test_previous_completed_filing_matches_brute_force_when_ids_and_dates_disagree(spark):
    import datetime as dt

    from ledgerfold.plans.filings import previous_completed_filing
    from ledgerfold.sources.tables import schema_of

    rng = random.Random(5)
    cols = [c.split()[0] for c in schema_of("filings").split(", ")]
    rows = []
    base = dt.datetime(1990, 1, 1, tzinfo=dt.timezone.utc)
    for i in range(1, 400):
        # Made-up ledger: a late-loaded block of old filings gets high ids.
        days = rng.randrange(0, 12000) if i > 300 else i * 30 + rng.randrange(0, 20)
        rec = {"id": i, "business_id": rng.choice([1, 1, 1, 2]), "status": rng.choice(["COMPLETED", "COMPLETED", "PAID"]),
               "effective_date": base + dt.timedelta(days=days)}
        rows.append(tuple(rec.get(c) for c in cols))
    f = spark.createDataFrame(rows, schema_of("filings"))
    got = {r.filing_id: r.previous_filing_id for r in previous_completed_filing(f).collect()}
    recs = [dict(zip(cols, r)) for r in rows]
    for r in recs:
        cands = [(c["effective_date"], c["id"]) for c in recs if c["business_id"] == r["business_id"]
                 and c["status"] == "COMPLETED" and c["id"] < r["id"] and c["effective_date"] < r["effective_date"]]
        assert got[r["id"]] == (max(cands)[1] if cands else None), r["id"]
