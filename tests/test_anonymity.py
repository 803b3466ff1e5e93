"""Coarsened traits against a group-by-group version in plain Python."""

from __future__ import annotations

import random
from collections import Counter

from examlake.operators.anonymity import coarsened


def test_small_groups_lose_traits_in_turn(spark):
    rng = random.Random(4)
    rows = [(rng.choice([1, 2]), rng.choice("aab") if rng.random() > 0.1 else None, rng.randint(1, 12), i) for i in range(150)]
    rows += [(3, "z", 1, 900 + i) for i in range(4)]  # too few even without traits
    want, left = [], rows
    for lost in range(3):
        shown = [(y, None if lost > 1 else t, None if lost > 0 else n, v) for y, t, n, v in left]
        sizes = Counter(r[:3] for r in shown)
        want += [r for r in shown if sizes[r[:3]] >= 5]
        left = [r for r, s in zip(left, shown) if sizes[s[:3]] < 5]
    df = spark.createDataFrame(rows, "year int, place string, age int, value int")
    got = [tuple(r) for r in coarsened(df, ("year",), ("age", "place")).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert left and len({(r[1] is None, r[2] is None) for r in want}) > 2
    assert coarsened(df.limit(0), ("year",), ("age", "place")).count() == 0
