"""The search for the latest earlier row with a lower key, against trying every pair."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerfold.operators.predecessors import latest_with_lower_key

START = dt.datetime(2020, 1, 1)


def _rows(count, owners, moments, agreement):
    """Made-up rows; ``agreement`` says how the order of times follows that of keys."""
    rng = random.Random(count)
    rows = []
    for key in range(count):
        place = {"same": key, "reverse": count - key, "none": rng.randrange(count)}[agreement]
        rows.append((key, rng.choice(owners), START + dt.timedelta(hours=place * moments // count), rng.random() < 0.7))
    return rows


def _expected(rows):
    out = {}
    for key, owner, at, _ in rows:
        fits = [(t, k) for k, o, t, candidate in rows if candidate and owner is not None and o == owner and k < key and at and t and t < at]
        out[key] = max(fits)[1] if fits else None
    return out


@pytest.mark.parametrize("agreement,owners,moments", [("same", [1, 2], 5000), ("reverse", [1], 5000), ("none", [1], 5000), ("none", [1, 1, 1, 2, None], 40)])
def test_equals_trying_every_pair(spark, agreement, owners, moments):
    rows = _rows(1500, owners, moments, agreement) + [(9000, 1, None, True)]
    df = spark.createDataFrame(rows, "id bigint, owner bigint, at timestamp, candidate boolean")
    found = latest_with_lower_key(df, "owner", "at", "id", F.col("candidate"), "previous").collect()
    assert len(found) == len(rows)
    assert dict(map(tuple, found)) == _expected([(k, o, t, c) for k, o, t, c in rows])


def test_three_levels_of_the_tree(spark):
    """5,000 candidates of one owner, whose only lower key is the very first in time."""
    df = spark.range(1, 5001).selectExpr("id", "1L as owner", "timestamp_seconds(if(id = 1, 0, 100000 - id)) as at", "true as candidate")
    found = {r.id: r.previous for r in latest_with_lower_key(df, "owner", "at", "id", F.col("candidate"), "previous").collect()}
    assert found.pop(1) is None
    assert len(found) == 4999 and set(found.values()) == {1}


def test_empty_table(spark):
    df = spark.createDataFrame([], "id bigint, owner bigint, at timestamp, candidate boolean")
    assert latest_with_lower_key(df, "owner", "at", "id", F.col("candidate"), "previous").count() == 0
