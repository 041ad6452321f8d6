"""Skew-safe ranks and quantiles, and the reproducible splits built on them."""

from __future__ import annotations

import math
import random

import numpy as np

from presslens.operators import ordering, split


def skewed_rows(n=3000, seed=7):
    """One hot class holding a third of the rows, a few mid-size ones and singletons."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        r = rnd.random()
        cls = "hot" if r < 0.34 else f"c{int(r * 10)}" if r < 0.98 else f"single{i}"
        rows.append((i, cls))
    return rows


def test_running_before_is_exact_rank_under_skew(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, "idx int, publication string")
    got = {r["idx"]: r["before"] for r in ordering.running_before(df, ["publication"], ["idx"]).collect()}
    seen: dict[str, int] = {}
    for idx, cls in sorted(rows):
        assert got[idx] == seen.get(cls, 0)
        seen[cls] = seen.get(cls, 0) + 1


def test_exact_quantiles_match_numpy_linear(spark):
    rnd = random.Random(3)
    rows = [(g, float(rnd.randint(0, 50))) for g in ["a"] * 1000 + ["b"] * 7 + ["c"] for _ in range(1)]
    rows += [("a", None), ("b", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = {(r["g"], r["p"]): r["value"] for r in ordering.exact_quantiles(df, ["g"], "v", probs).collect()}
    for g in ["a", "b", "c"]:
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        for p in probs:
            assert math.isclose(got[(g, p)], float(np.quantile(vals, p)), abs_tol=1e-9)


def test_stratified_split_quotas_and_determinism(spark):
    rows = skewed_rows(1200)
    df = spark.createDataFrame(rows, "idx int, publication string")
    a = {r["idx"]: r["part"] for r in split.stratified_split(df, 0.3, 42).collect()}
    b = {r["idx"]: r["part"] for r in split.stratified_split(df.repartition(5), 0.3, 42).collect()}
    assert a == b and len(a) == len(rows)
    n_test = sum(1 for p in a.values() if p == "test")
    assert n_test == math.ceil(0.3 * len(rows))
    sizes: dict[str, int] = {}
    tests: dict[str, int] = {}
    for idx, cls in rows:
        sizes[cls] = sizes.get(cls, 0) + 1
        tests[cls] = tests.get(cls, 0) + (a[idx] == "test")
    for cls, n in sizes.items():
        assert abs(tests[cls] - 0.3 * n) < 1.0


def test_random_split_size(spark):
    rows = skewed_rows(1000)
    df = spark.createDataFrame(rows, "idx int, publication string")
    parts = [r["part"] for r in split.random_split(df, 0.3, 1).collect()]
    assert parts.count("test") == 300


def test_stratified_folds_balanced(spark):
    rows = skewed_rows(900)
    df = spark.createDataFrame(rows, "idx int, publication string")
    got = split.stratified_folds(df, 5, 42).collect()
    assert len(got) == len(rows)
    per: dict[str, list[int]] = {}
    for r in got:
        per.setdefault(r["publication"], [0] * 5)[r["fold"]] += 1
    for counts in per.values():
        assert max(counts) - min(counts) <= 1
