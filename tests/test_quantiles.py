"""Distributed exact percentiles equal Spark's single-task exact percentile."""

from __future__ import annotations

import random

import pytest

from pyspark.sql import functions as F

from barwise.operators.quantiles import exact_percentiles, value_ranks

PROBS = (0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0)
NAMES = [f"p{i}" for i in range(len(PROBS))]


def test_matches_builtin_percentile_with_a_hot_group(spark):
    rng = random.Random(3)
    rows = []
    # One group holds most rows; others are small, one has a single value,
    # one has only NULLs, and values repeat.
    for _ in range(5000):
        rows.append(("hot", "x", round(rng.gauss(0, 1), 2)))
    for g in range(20):
        for _ in range(rng.randint(1, 30)):
            rows.append((f"g{g}", "y" if g % 2 else None, float(rng.randint(-5, 5))))
    rows.append(("single", "z", 7.0))
    rows.append(("nulls", "z", None))
    df = spark.createDataFrame(rows, "a string, b string, v double")
    got = exact_percentiles(df, ["a", "b"], "v", PROBS, NAMES, partitions=7)
    want = df.groupBy("a", "b").agg(F.percentile("v", list(PROBS)).alias("q")).where(F.col("q").isNotNull())
    want = want.select("a", "b", *[F.col("q")[i].alias(n) for i, n in enumerate(NAMES)])
    g = {(r.a, r.b): r for r in got.collect()}
    w = {(r.a, r.b): r for r in want.collect()}
    assert set(g) == set(w) and ("nulls", "z") not in g
    for key, row in w.items():
        for n in NAMES:
            assert abs(g[key][n] - row[n]) < 1e-9, (key, n, g[key][n], row[n])


def test_small_and_large_groups_have_one_definition(spark):
    rng = random.Random(5)
    groups = {"big": [rng.random() for _ in range(12_000)], "small": [1.0, 2.0, 4.0], None: [3.0, 5.0]}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v double")
    out = {r.g: (r.lo, r.mid, r.hi) for r in exact_percentiles(df, ["g"], "v", (0.05, 0.5, 0.95), ["lo", "mid", "hi"]).collect()}
    for g, values in groups.items():
        ordered = sorted(values)
        for p, got in zip((0.05, 0.5, 0.95), out[g]):
            at = p * (len(ordered) - 1)
            low = int(at)
            high = min(low + 1, len(ordered) - 1)
            assert got == pytest.approx(ordered[low] + (at - low) * (ordered[high] - ordered[low]))


def test_ranks_equal_window_ranks(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None]), rng.choice([0.0, 0.5, 1.0, 2.0, None, rng.random()])) for _ in range(500)] + [("lone", 1.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r.g, r.v): (r.below, r.equal, r.total) for r in value_ranks(df, ["g"], "v").collect()}
    size = lambda v: (v is not None, v or 0.0)
    for g, v in set(rows):
        own = [size(x) for h, x in rows if h == g]
        assert got[g, v] == (sum(x < size(v) for x in own), own.count(size(v)), len(own))
