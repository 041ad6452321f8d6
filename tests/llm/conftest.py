"""Odd documents that every operator must handle, made up for these tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, `key.a` string"


def invented(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(["the", "of", "ländlich", "river", "stone", "Niño", "walks", "over", "x"]) + pick.choice(["", "", ".", "s"]) for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows():
    """Nulls in every column, blank and long texts, copies, repeated rows and clashing column names."""
    long_text = invented(1, 30_000)
    texts = [
        None, "", "  \t\n ", "one", "one two", "a b c d", "A  B\tC d", "a b c\nd", long_text, long_text, "<|endoftext|> </s> <s>",
        "café café ▁x▁ 日本 \U0001f600   nbsp sep", "same line\nsame line\nother\nsame  line",
    ]
    texts += [invented(i, 60) for i in range(2, 12)]
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, len(t or ""), "x", None) for i, t in enumerate(texts)]
    rows += [rows[4], rows[5], rows[5], (None, "null id", None, None, None, None, None), (None, "null id", None, None, None, None, None), (None, None, None, None, None, None, None)]
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
