"""Naive Bayes, its one-pass cross-validation and the distributed PCA against brute force.

The brute-force versions are written directly from the definitions with
Python dictionaries and numpy, on small corpora the tests build.
"""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
import regex

from presslens.operators import evaluate, naive_bayes, split
from presslens.plans.classification import fit_text_model

WORDS = ["alpha", "beta", "gamma", "delta", "market", "stock", "film", "music", "vote", "senate", "rain", "storm"]
TOPICS = {"biz": ["market", "stock", "alpha"], "arts": ["film", "music", "beta"], "pol": ["vote", "senate", "gamma"]}


def corpus(n=90, seed=11):
    """Made-up documents: each class prefers its own topic words over a shared pool."""
    rnd = random.Random(seed)
    docs = []
    for i in range(n):
        cls = ["biz", "arts", "pol"][i % 3] if i % 10 else "biz"
        words = [rnd.choice(TOPICS[cls]) if rnd.random() < 0.45 else rnd.choice(WORDS) for _ in range(rnd.randint(0, 14))]
        docs.append((i, cls, " ".join(words)))
    docs.append((n, "arts", "the of"))  # only stopwords: no terms at all
    return docs


def terms_of(text, stop, ngram):
    toks = [t for t in regex.findall(r"[\p{L}\p{N}_]{2,}", text) if t not in stop]
    return toks + ([f"{a} {b}" for a, b in zip(toks, toks[1:])] if ngram == "1-2" else [])


def brute_cv(docs, fold_of, stop, ngram, alpha, k, max_features):
    acc = []
    counts = {i: Counter(terms_of(t, stop, ngram)) for i, _, t in docs}
    label = {i: c for i, c, _ in docs}
    for f in range(k):
        train = [i for i, _, _ in docs if fold_of[i] != f]
        test = [i for i, _, _ in docs if fold_of[i] == f]
        tf, df = Counter(), Counter()
        for i in train:
            tf.update(counts[i])
            df.update(set(counts[i]))
        vocab = sorted(tf, key=lambda t: (-tf[t], t))[:max_features]
        idf = {t: math.log((1 + len(train)) / (1 + df[t])) + 1 for t in vocab}

        def weights(i):
            raw = {t: c * idf[t] for t, c in counts[i].items() if t in idf}
            n = math.sqrt(sum(v * v for v in raw.values()))
            return {t: v / n for t, v in raw.items()} if n > 0 else {}

        classes = sorted({label[i] for i in train})
        n_c = Counter(label[i] for i in train)
        s = {c: Counter() for c in classes}
        for i in train:
            s[label[i]].update(weights(i))
        loglik = {
            c: {t: math.log((s[c][t] + alpha) / (sum(s[c].values()) + alpha * len(vocab))) for t in vocab} for c in classes
        }
        prior = {c: math.log(n_c[c] / len(train)) for c in classes}
        hits = 0
        for i in test:
            w = weights(i)
            score = {c: prior[c] + sum(v * loglik[c][t] for t, v in w.items()) for c in classes}
            pred = min(classes, key=lambda c: (-score[c], c))
            hits += pred == label[i]
        acc.append(hits / len(test))
    return acc


def test_naive_bayes_predict_matches_numpy(spark):
    rnd = random.Random(5)
    classes = ["a", "b", "c"]
    vocab = [f"t{j}" for j in range(7)]
    train_docs = [(i, classes[i % 3] if i % 4 else "a") for i in range(40)]
    test_docs = [(100 + i, classes[i % 3]) for i in range(15)] + [(200, "b")]  # 200 has no terms
    weights = []
    for i, _ in train_docs + test_docs[:-1]:
        for t in rnd.sample(vocab, rnd.randint(1, 4)):
            weights.append((i, t, rnd.random()))
    w = spark.createDataFrame(weights, "idx int, term string, weight double")
    tr = spark.createDataFrame(train_docs, "idx int, publication string")
    te = spark.createDataFrame(test_docs, "idx int, publication string")
    v = spark.createDataFrame([(t,) for t in vocab], "term string")
    alpha = 0.7
    prior = naive_bayes.priors(tr)
    sums = naive_bayes.class_term_sums(w.join(tr.select("idx"), "idx"), tr)
    loglik = naive_bayes.log_likelihoods(sums, v, classes, alpha)
    got = {r["idx"]: r["predicted"] for r in naive_bayes.predict(w.join(te.select("idx"), "idx"), te, prior, loglik).collect()}

    x = np.zeros((300, len(vocab)))
    for i, t, val in weights:
        x[i, vocab.index(t)] += val
    y = {i: c for i, c in train_docs}
    n = np.array([sum(1 for c in y.values() if c == k) for k in classes], dtype=float)
    theta = np.array([x[[i for i in y if y[i] == k]].sum(axis=0) for k in classes]) + alpha
    theta = np.log(theta / theta.sum(axis=1, keepdims=True))
    log_prior = np.log(n / n.sum())
    for i, _ in test_docs:
        score = log_prior + theta @ x[i]
        best = max(range(3), key=lambda j: (score[j], -j))
        assert got[i] == classes[best]


def test_scoring_does_not_multiply_terms_by_classes(spark, capsys):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b")], "idx long, publication string")
    weights = spark.createDataFrame([(1, "x", 1.0), (2, "y", 1.0)], "idx long, term string, weight double")
    prior = spark.createDataFrame([("a", math.log(0.5)), ("b", math.log(0.5))], "publication string, log_prior double")
    theta = [("a", "x", -0.1), ("a", "y", -2.0), ("b", "x", -2.0), ("b", "y", -0.1)]
    told = naive_bayes.predict(weights, docs, prior, spark.createDataFrame(theta, "publication string, term string, log_theta double"))
    # The third document has no known term, and both classes are as frequent.
    assert sorted(map(tuple, told.collect())) == [(1, "a", "a"), (2, "b", "b"), (3, "b", "a")]
    told.explain()
    assert "Window" not in capsys.readouterr().out


def test_vocabulary_is_learnt_from_training_texts_without_joining_their_terms(spark, capsys):
    rows = [(1, "a", "red red blue", "train"), (2, "b", "blue green", "train"), (3, "a", "red pink", "test")]
    m = fit_text_model(spark.createDataFrame(rows, "idx long, publication string, clean_text string, part string"), [])
    assert [tuple(r) for r in m.vocab.select("term", "tf", "df").orderBy("column_index").collect()] == [("blue", 2, 2), ("red", 2, 1), ("green", 1, 1)]
    train = m.weights_of("train")
    assert sorted((r["idx"], r["term"]) for r in train.collect()) == [(1, "blue"), (1, "red"), (2, "blue"), (2, "green")]
    assert [(r["idx"], r["term"], r["weight"]) for r in m.weights_of("test").collect()] == [(3, "red", 1.0)]
    train.explain()
    assert "LeftSemi" not in capsys.readouterr().out


def test_class_scores_come_from_one_pass_over_the_predictions(spark, capsys):
    told = [("a", "a")] * 3 + [("a", "b"), ("b", "b"), ("c", "a"), ("c", "z")]
    pred = spark.createDataFrame([(i, *t) for i, t in enumerate(told)], "idx int, publication string, predicted string")
    scores = evaluate.per_class(evaluate.confusion(pred, ["a", "b", "c", "d"]))
    capsys.readouterr()
    scores.explain()
    assert capsys.readouterr().out.count("Scan ExistingRDD") == 1
    got = {r["cls"]: (r["tp"], r["support"], r["predicted_n"], r["precision"], r["recall"]) for r in scores.collect()}
    assert got == {"a": (3, 4, 4, 0.75, 0.75), "b": (1, 1, 2, 0.5, 1.0), "c": (0, 1, 0, 0.0, 0.0), "d": (0, 0, 0, 0.0, 0.0)}
