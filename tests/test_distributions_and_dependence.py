"""Histograms, characters, rank correlation, association and vocabulary distance on small odd tables."""

from __future__ import annotations

import math
import random
import unicodedata
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from presslens import schema
from presslens.operators import agenda, dependence, distributions


def mean_ranks(values):
    ordered = sorted(values)
    return np.array([ordered.index(v) + (ordered.count(v) + 1) / 2 for v in values])


def test_rank_correlation_with_ties_outliers_and_nulls(spark):
    pick = random.Random(8)
    rows = [(pick.choice([None, 1, 1, 1, 2, 10**15]), pick.randint(0, 9) ** 9, 7, i if i % 4 else None) for i in range(200)]
    names = ["d", "a", "c", "b"]
    got = {tuple(r)[:2]: r["spearman"] for r in dependence.rank_correlation(spark.createDataFrame(rows, "d long, a long, c int, b long"), names).collect()}
    assert len(got) == 6
    for (x, y), value in got.items():
        both = [(r[names.index(x)], r[names.index(y)]) for r in rows if None not in (r[names.index(x)], r[names.index(y)])]
        if "c" in (x, y):
            assert value is None
        else:
            assert value == pytest.approx(np.corrcoef(mean_ranks([p for p, _ in both]), mean_ranks([q for _, q in both]))[0, 1])


def test_rank_correlation_of_fractions_and_of_nothing(spark):
    frame = spark.createDataFrame([(0.1, 3.0), (0.2, 2.5), (0.3, -math.inf)], "x double, y double")
    assert dependence.rank_correlation(frame, ["x", "y"]).first()["spearman"] == pytest.approx(-1)
    assert [tuple(r) for r in dependence.rank_correlation(frame.where("x > 1"), ["x", "y"]).collect()] == [("x", "y", None)]


def test_association_matches_a_full_contingency_table(spark):
    pick = random.Random(9)
    rows = []
    for i in range(300):
        a = pick.choice(["u", "v", "w", "W", "", None])
        rows.append((a, f"{a}!" if a is not None else "x", pick.choice("pq"), "same", f"row {i}"))
    names = ["a", "copy", "free", "one", "own"]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in dependence.association(spark.createDataFrame(rows, [*names]), names).collect()}
    assert len(got) == 10
    for (x, y), (n, value) in got.items():
        both = [(r[names.index(x)], r[names.index(y)]) for r in rows if None not in (r[names.index(x)], r[names.index(y)])]
        seen, left, right = Counter(both), Counter(p for p, _ in both), Counter(q for _, q in both)
        assert n == len(both)
        if "one" in (x, y):
            assert value is None
            continue
        chi2 = sum((seen[p, q] - left[p] * right[q] / n) ** 2 / (left[p] * right[q] / n) for p in left for q in right)
        assert value == pytest.approx(math.sqrt(chi2 / n / (min(len(left), len(right)) - 1)))
    assert got["a", "copy"][1] == pytest.approx(1)


def test_histogram_bins_are_exact(spark):
    pick = random.Random(10)
    values = {
        "small": [pick.randint(-3, 90) for _ in range(400)],
        "huge": [pick.randint(-(2**62), 2**62) for _ in range(398)] + [-(2**63), 2**63 - 1],
        "same": [5] * 400,
        "none": [None] * 400,
        "gaps": [pick.choice([None, 0, 10**6]) for _ in range(400)],
    }
    frame = spark.createDataFrame(list(zip(*values.values())), ", ".join(f"{c} long" for c in values))
    got = distributions.histograms(frame, {c: F.col(c) for c in values}).collect()
    for c, found in values.items():
        present = [v for v in found if v is not None]
        mine = {r["bin"]: r for r in got if r["column_name"] == c}
        if not present:
            assert not mine
            continue
        lo, hi = min(present), max(present)
        want = Counter(min(49, math.floor(Fraction(50 * (v - lo), hi - lo))) if hi > lo else 0 for v in present)
        assert {b: r["n"] for b, r in mine.items()} == {b: want[b] for b in range(50 if hi > lo else 1)}
        assert (mine[0]["lower"], mine[max(mine)]["upper"]) == (float(lo), float(hi))
    assert distributions.histograms(frame.limit(0), {"small": F.col("small")}).count() == 0


def test_characters_by_category(spark):
    texts = [None, "", "aB1 \t\r\n", "é é", "日本​\xa0", "\U0001f600\U00010400", "x" * 5000] * 90
    rows = [(t, None if i % 2 else t) for i, t in enumerate(texts)]
    got = distributions.character_categories(spark.createDataFrame(rows, "a string, b string").repartition(3), ["a", "b"]).collect()
    for k, c in enumerate("ab"):
        counts = Counter("".join(r[k] or "" for r in rows))
        want = {}
        for ch, n in counts.items():
            total, kinds = want.get(unicodedata.category(ch), (0, 0))
            want[unicodedata.category(ch)] = (total + n, kinds + 1)
        assert {r["category"]: (r["n"], r["n_distinct"]) for r in got if r["column_name"] == c} == want


def test_vocabularies_drift_apart(spark):
    def article(i, date, outlet, body):
        return (i, i, date, 2018, 1, 1, None, "t", body, None, None, outlet, None)

    rows = [
        article(1, "2018-01-03", "A", "market market rain"),
        article(2, "2018-01-20 10:00:00", "B", "rain market market"),
        article(2, "2018-01-20 10:00:00", "B", "rain market market"),
        article(3, "2018-02-03", "A", "market market market rain"),
        article(4, "2018-02-03", "B", "senate rain"),
        article(5, "2018-03-03", "A", "market"),
        article(6, "2018-03-03", "B", "senate vote"),
        article(7, "2018-03-03", "C", "the"),
        article(8, "not a date", "C", "market"),
    ]
    got = agenda.vocabulary_distance(spark.createDataFrame(rows, schema.ARTICLES), ["the"]).orderBy("year_month").collect()
    half = (0.75 + 0.5 + 0.25 * math.log2(0.25 / 0.375) + 0.5 * math.log2(0.5 / 0.375)) / 2
    assert [tuple(r)[1:5] for r in got] == [("A", "B", 3, 3), ("A", "B", 4, 2), ("A", "B", 1, 2)]
    assert [r["distance"] for r in got] == pytest.approx([0, half, 1], abs=1e-12)
