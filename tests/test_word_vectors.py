"""Word vectors against dense algebra, and the texts made of them."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from presslens.operators import word_vectors
from presslens.operators.features import term_counts, vocabulary
from tests.test_models import corpus, terms_of

STOP = ["the", "of"]


def test_word_vectors_match_a_dense_decomposition(spark):
    docs = corpus(80, 3)
    frame = spark.createDataFrame(docs, "idx int, publication string, clean_text string")
    vocab = vocabulary(term_counts(frame, STOP), 10).persist()
    column = {r["term"]: r["column_index"] for r in vocab.collect()}
    near = Counter()
    for _, _, text in docs:
        toks = terms_of(text, STOP, "1-1")
        for i, a in enumerate(toks):
            for b in toks[max(0, i - 5) : i] + toks[i + 1 : i + 6]:
                if a in column and b in column:
                    near[column[a], column[b]] += 1
    alone, total = Counter(), sum(near.values())
    for (a, _), n in near.items():
        alone[a] += n
    m = np.zeros((10, 10))
    for (a, b), n in near.items():
        m[a, b] = max(0.0, math.log(n * total / alone[a] / alone[b]))
    _, s, v = np.linalg.svd(m - m.mean(axis=0))
    want = v[:4].T * (s[:4] ** 2 / 9) ** 0.25
    got = word_vectors.learn(frame, STOP, vocab, 4)
    assert got.shape == (10, 4) and np.abs(got) == pytest.approx(np.abs(want), abs=1e-6)
    assert word_vectors.learn(frame, STOP, vocab, 50).shape == (10, 10)


def test_text_vectors_have_length_one_or_are_zero(spark):
    vectors = np.array([[3.0, 0.0], [0.0, 4.0], [1.0, 1.0]])
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "idx int, publication string")
    weights = spark.createDataFrame([(1, 0, 1.0), (1, 1, 0.5), (3, 2, 7.0)], "idx int, column_index int, weight double")
    got = {r["idx"]: r["features"].toArray().tolist() for r in word_vectors.text_vectors(docs, weights, vectors).collect()}
    assert got == {1: pytest.approx([3 / 13**0.5, 2 / 13**0.5]), 2: [0, 0], 3: pytest.approx([0.5**0.5, 0.5**0.5])}


def test_neighbours_are_counted_as_numbers_in_any_slice_of_the_texts(spark, monkeypatch):
    monkeypatch.setattr(word_vectors, "TEXTS_AT_ONCE", 2)
    texts = ["aa bb cc", "aa xx bb", "", "aa aa", "cc"]
    docs = spark.createDataFrame(list(enumerate(texts)), "idx int, clean_text string").coalesce(1)
    vocab = spark.createDataFrame([("aa", 0), ("bb", 1), ("cc", 2)], "term string, column_index int")
    near = word_vectors.near_counts(docs, [], vocab, window=1)
    assert sorted(map(tuple, near.collect())) == [(0, 0, 2), (0, 1, 1), (1, 0, 1), (1, 2, 1), (2, 1, 1)]
