"""Experiment plans on a small press made up for these tests, in which the right scores are known.

Two papers use the same words in another order, so only pairs of words tell
them apart. The wire writes like the first paper but names itself.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from presslens import schema
from presslens.operators import split
from presslens.plans import classification, experiments, outlets, words
from tests.conftest import data_root, duck, sql_rows
from tests.test_models import brute_cv, terms_of

FILLERS = ["stone", "river", "cloud", "grass", "amber"]
ORDERS = {"North Post": "red blue green", "South Post": "blue red green", "Corvex Wire": "corvex red blue green"}
SIZES = {"North Post": 60, "South Post": 40, "Corvex Wire": 20}
SETS = {"imbalanced": ["North Post", "South Post"], "balanced_trio": ["South Post", "Corvex Wire"], "wire_vs_papers": ["Corvex Wire", "North Post"]}
STOP = ["the", "of"]


@pytest.fixture(scope="module")
def press(spark, tmp_path_factory):
    """Folder with the tables of the made-up press."""
    pick, day, rows = random.Random(4), dt.datetime(2018, 5, 1), []
    for outlet, size in SIZES.items():
        for _ in range(size):
            parts = [ORDERS[outlet], "the", *pick.choices(FILLERS, k=pick.randint(1, 3))]
            body = " ".join(parts * pick.randint(1, 3))
            rows.append((len(rows), len(rows), "2018-05-01", 2018, 5, 1, None, f"{outlet[:5]} {pick.choice(FILLERS)}", body, None, None, outlet, day))
    folder = str(tmp_path_factory.mktemp("press"))
    names = [(i, o, o[:5], "newspaper", "x.example", o.split()[0].lower(), o.lower(), [o.lower()]) for i, o in enumerate(SIZES)]
    tables = {
        "articles": (rows + rows[:9], schema.ARTICLES),
        "outlets": (names, schema.OUTLETS),
        "stopwords": ([(w, "base") for w in STOP], schema.STOPWORDS),
        "label_sets": ([(s, i + 1, o) for s, found in SETS.items() for i, o in enumerate(found)], schema.LABEL_SETS),
    }
    for name, (values, declared) in tables.items():
        spark.createDataFrame(values, declared).write.parquet(f"{folder}/{name}.parquet")
    return folder


def accuracy(rows):
    return sum(r["publication"] == r["predicted"] for r in rows) / len(rows)


def test_logistic_regression_needs_pairs_of_words(spark, press):
    single = experiments.logreg_predictions(spark, press).collect()
    assert len(single) == 30 and accuracy(single) < 0.9
    assert all(0 < r["p_max"] <= 1 for r in single)
    report = {r["label"]: r for r in experiments.logreg_class_report(spark, press).collect()}
    assert {k: r["support"] for k, r in report.items()} == {"North Post": 18, "South Post": 12, "accuracy": 30, "macro avg": 30, "weighted avg": 30}
    assert all(r["f1"] == 1 for r in report.values())


def test_svm_tells_the_papers_apart(spark, press):
    got = {(r["publication"], r["predicted"]): r["n"] for r in experiments.confusion_matrix_svm(spark, press).collect()}
    assert got == {("North Post", "North Post"): 18, ("South Post", "South Post"): 12, ("North Post", "South Post"): 0, ("South Post", "North Post"): 0}
    assert {r["f1"] for r in experiments.svm_class_report(spark, press).collect()} == {1.0}


def test_grid_prefers_pairs_and_its_best_model_is_refitted(spark, press):
    ranked = experiments.cv_scores_summary(spark, press).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 9))
    assert ranked == sorted(ranked, key=lambda r: (-r["mean_accuracy"], r["ngram"], r["alpha"]))
    assert [r["ngram"] for r in ranked[:4]] == ["1-2"] * 4 and ranked[0]["mean_accuracy"] > 0.95
    assert [tuple(r) for r in experiments.nb_best_model_report(spark, press).collect()] == [("1-2", ranked[0]["alpha"], 1.0, 1.0)]
    report = {r["label"]: (r["recall"], r["support"]) for r in experiments.class_report_nb_tuned(spark, press).collect()}
    assert report["South Post"] == (1.0, 12) and report["accuracy"] == (1.0, 30)


def test_every_fold_count_gets_folds_and_fits_of_its_own(spark, press):
    train = classification.split_documents(spark, press).where("part = 'train'").select("idx", "publication", "clean_text")
    docs = [tuple(r) for r in train.collect()]
    common = {r["idx"]: r["fold"] for r in split.stratified_folds(train, 30, schema.SEED).collect()}
    got = {r["k"]: r for r in experiments.cv_k_sweep(spark, press, (2, 3, 5)).collect()}
    assert sorted(got) == [2, 3, 5]
    for k, r in got.items():
        folds = brute_cv(docs, {i: f % k for i, f in common.items()}, STOP, "1-2", 0.5, k, schema.MAX_FEATURES)
        assert (r["n_folds"], r["mean_accuracy"], r["std_accuracy"]) == pytest.approx((k, np.mean(folds), np.std(folds)))


@pytest.mark.parametrize("plan", [experiments.ablation_nb, experiments.ablation_svm])
def test_without_its_name_the_wire_is_taken_for_the_paper_it_writes_like(spark, press, plan):
    got = {r["variant"]: (r["accuracy"], r["recall_wire"]) for r in plan(spark, press).collect()}
    assert got["none"][0] > 0.9 and got["none"][1] > 0.6
    for variant in ("wire", "outlets"):
        assert got[variant][0] < 0.85 and got[variant][1] < 0.5


def test_other_label_sets_and_titles(spark, press):
    got = {(r["set_name"], r["model"]): tuple(r)[2:] for r in experiments.label_set_swap(spark, press).collect()}
    both = {("imbalanced", m): (30, 1.0, 1.0, 0.6) for m in ("nb", "svm")} | {("balanced_trio", m): (18, 1.0, 1.0, 12 / 18) for m in ("nb", "svm")}
    assert got == {k: pytest.approx(v) for k, v in both.items()}
    titles = {r["model"]: tuple(r)[1:] for r in experiments.title_classification(spark, press).collect()}
    assert titles == {m: pytest.approx((30, 1.0, 1.0, 0.6)) for m in ("nb", "svm")}


def dense_variance(docs, stop, ngram, use_idf):
    """Shares of variance and coordinates of the centred matrix by a dense eigendecomposition."""
    counts = [Counter(terms_of(t, stop, ngram)) for _, t in docs]
    df = Counter(t for c in counts for t in c)
    column = {t: j for j, t in enumerate(sorted(df))}
    x = np.zeros((len(docs), len(column)))
    for i, c in enumerate(counts):
        for t, n in c.items():
            x[i, column[t]] = n * ((math.log((1 + len(docs)) / (1 + df[t])) + 1) if use_idf else 1)
    x /= np.linalg.norm(x, axis=1)[:, None]
    x -= x.mean(axis=0)
    _, s, v = np.linalg.svd(x, full_matrices=False)
    return s[:2] ** 2 / (s**2).sum(), np.abs(x @ v[:2].T), len(column)


def train_texts(spark, press, set_name="imbalanced"):
    return sorted((r["idx"], r["clean_text"]) for r in classification.split_documents(spark, press, set_name).where("part = 'train'").collect())


@pytest.mark.parametrize("plan", ["configurations", "single_changes"])
def test_explained_variance_of_each_vectoriser_setting(spark, press, plan):
    docs = train_texts(spark, press)
    got = {(r["configuration"], r["component"]): (r["ratio"], r["n_features"]) for r in getattr(experiments, f"pca_{plan}")(spark, press).collect()}
    want = {}
    for name, ngram, use_stop, use_idf in getattr(experiments, f"PCA_{plan.upper()}"):
        ratios, _, size = dense_variance(docs, STOP if use_stop else [], ngram, use_idf)
        want |= {(name, i + 1): pytest.approx((r, size), rel=1e-5) for i, r in enumerate(ratios)}
    assert got == want


def test_map_of_another_label_set(spark, press):
    docs = train_texts(spark, press, "balanced_trio")
    ratios, coordinates, _ = dense_variance(docs, STOP, "1-2", True)
    got = {r["idx"]: r for r in experiments.pca_label_set_map(spark, press).collect()}
    assert sorted(got) == [i for i, _ in docs]
    for (i, _), place in zip(docs, coordinates):
        assert (abs(got[i]["pc1"]), abs(got[i]["pc2"])) == pytest.approx(tuple(place), abs=1e-4)
        assert (got[i]["ratio1"], got[i]["ratio2"]) == pytest.approx(tuple(ratios), rel=1e-5)


def test_sketches_stay_close_to_exact_values(spark):
    folder = f"{data_root()}/sf0.1"
    con = duck(folder)
    exact = dict(sql_rows(con, "SELECT publication, count(DISTINCT author) FROM articles WHERE publication IS NOT NULL GROUP BY 1")[1])
    for r in outlets.approx_distinct_authors(spark, folder).collect():
        assert abs(r[1] - exact[r["publication"]]) <= max(2, 0.15 * exact[r["publication"]])
    counts = defaultdict(list)
    for _, outlet, n in sql_rows(con, words.WORD_COUNTS_SQL)[1]:
        counts[outlet].append(n)
    for r in words.approx_word_count_quantiles(spark, folder).collect():
        mine = sorted(counts[r["publication"]])
        assert r["word_count"] == mine[math.ceil(r["p"] * len(mine)) - 1]


def test_solver_and_scores_read_features_that_are_written_once(spark, capsys):
    docs = spark.createDataFrame(
        [(1, "a", "market stock", "train"), (2, "b", "film music", "train"), (3, "b", "film stock", "test")],
        "idx long, publication string, clean_text string, part string",
    )
    model = classification.fit_text_model(docs, [], "1-2")
    train, test = experiments._vectors(model, "1-2", [])
    assert [r["idx"] for r in test.collect()] == [3] and train.count() == 2
    test.explain()
    assert "regexp_extract_all" not in capsys.readouterr().out
    train.unpersist()
