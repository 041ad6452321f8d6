"""Remedies for unequal classes: the rows they use, and their scores over the small tables."""

from __future__ import annotations

import os

from presslens.operators.imbalance import remedy_rows
from presslens.plans import classification, experiments
from tests.conftest import data_root


def test_rows_that_each_remedy_uses(spark):
    sizes = {"a": 7, "b": 3, "c": 2}
    docs = spark.createDataFrame([(i + 100 * k, p) for k, (p, n) in enumerate(sizes.items()) for i in range(n)], "idx long, publication string")
    used: dict[tuple[str, str], list] = {}
    for r in remedy_rows(docs, 42).collect():
        used.setdefault((r["remedy"], r["publication"]), []).append((r["repeats"], r["fit_weight"]))
    for p, n in sizes.items():
        assert used["none", p] == [(1, 1.0)] * n
        assert used["undersample", p] == [(1, 1.0)] * 2
        repeats = [x for x, _ in used["oversample", p]]
        assert sum(repeats) == 7 and len(repeats) == n and max(repeats) - min(repeats) <= 1
        assert used["weights", p] == [(1, 12 / (3 * n))] * n


def test_no_remedy_gives_the_plain_report(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    found = experiments.imbalance_remedies(spark, data_dir).collect()
    plain = {r["label"]: (r["precision"], r["recall"], r["f1"]) for r in classification.class_report_nb(spark, data_dir).collect()}
    none = {r["publication"]: (r["precision"], r["recall"], r["f1"]) for r in found if r["remedy"] == "none"}
    assert none and all(plain[p] == scores for p, scores in none.items())
    for remedy in ("undersample", "oversample"):
        assert len({r["n_train"] for r in found if r["remedy"] == remedy}) == 1
