"""Centroid clustering, fill-in-the-middle and secret scans against plain versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from presslens.llm import centroids, fill_middle, secret_scan
from presslens.llm.common import frequent_items


def plain_kmeans(rows, clusters, rounds, seed, dims, scale):
    """Full scans with Python integers."""
    whole = [
        (i, tuple(math.floor(scale * x) for x in v))
        for i, v in rows
        if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)
    ]
    order = sorted(whole, key=lambda r: (r[0] is None, hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centres))

    for _ in range(rounds):
        groups = {}
        for _, v in whole:
            groups.setdefault(nearest(v)[1], []).append(v)
        centres = [tuple(sum(x) // len(groups[j]) for x in zip(*groups[j])) if j in groups else c for j, c in enumerate(centres)]
    return Counter((i, nearest(v)[1], nearest(v)[0]) for i, v in whole), centres


@pytest.mark.parametrize("spread", [0.05, 2000.0])
def test_clusters_equal_full_scans(spark, spread):
    pick = random.Random(5)
    middles = [[pick.uniform(-1, 1) * spread * 8 for _ in range(6)] for _ in range(7)]
    rows = [(i, [pick.gauss(m, spread) for m in middles[min(i % 11, 6)]]) for i in range(600)]
    rows += [(600 + i, rows[0][1]) for i in range(200)]  # one very common vector
    rows += [(900, None), (901, []), (902, [1.0] * 5), (903, [1.0] * 5 + [None]), (904, [math.nan] * 6), (905, [math.inf] * 6), (None, [0.0] * 6), (3, rows[3][1]), (3, rows[3][1])]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, embedding array<double>, cluster string").repartition(5)
    found, centres = centroids.cluster_vectors(frame, clusters=9, rounds=4, dims=6)
    want, want_centres = plain_kmeans(rows, 9, 4, centroids.SEED, 6, centroids.SCALE)
    assert Counter(tuple(r) for r in found.collect()) == want
    assert [tuple(c) for c in centres.tolist()] == want_centres


def test_clusters_of_few_or_no_vectors(spark):
    schema = "vec_id bigint, embedding array<float>"
    assert centroids.cluster_vectors(spark.createDataFrame([], schema))[0].count() == 0
    found, centres = centroids.cluster_vectors(spark.createDataFrame([(1, [0.5, 0.25]), (2, [0.0, 1.0])], schema), dims=2)
    assert len(centres) == 2 and {r.distance for r in found.collect()} == {0}


def test_loosened_bounds_hold_and_fall_less_than_the_drift():
    pick = np.random.default_rng(1)
    old = pick.normal(size=(8, 5)) * 100
    new = old + pick.normal(size=(8, 5)) * 10
    radius = pick.uniform(1, 60, 8)
    fall = centroids.loosening(old, new, radius)
    drift = np.linalg.norm(new - old, axis=1)
    assert (fall <= drift.max() * 1.0001).all() and (fall < drift.max() * 0.99).any()
    for i in range(8):
        away = pick.normal(size=(4000, 5))
        members = old[i] + away / np.linalg.norm(away, axis=1)[:, None] * radius[i] * pick.uniform(0, 1, (4000, 1))
        others = [j for j in range(8) if j != i]
        before = np.linalg.norm(members[:, None] - old[others], axis=2).min(axis=1)
        after = np.linalg.norm(members[:, None] - new[others], axis=2).min(axis=1)
        assert (after >= before - fall[i]).all()


def test_few_vectors_are_scanned_once_clusters_settle():
    pick = np.random.default_rng(2)
    middles = pick.integers(-5000, 5000, (6, 8))
    vectors = (middles[pick.integers(0, 6, 3000)] + pick.normal(0, 50, (3000, 8))).astype(np.int64)
    none = np.zeros(6)
    cluster, lower, distance = centroids.reassign(vectors, np.zeros(3000, np.int64), np.full(3000, -np.inf), middles, none)
    moved = np.stack([vectors[cluster == j].mean(axis=0).astype(np.int64) for j in range(6)])
    radius = np.sqrt([distance[cluster == j].max() for j in range(6)])
    lower = lower - centroids.loosening(middles, moved, radius)[cluster]
    assert (np.linalg.norm(vectors - moved[cluster], axis=1) < lower).all()


def units(text, unit):
    pattern = {"character": r"[\s\S]", "word": "^[ \t-\r]+|[^ \t-\r]+[ \t-\r]*", "line": "[^\n]*\n|[^\n]+"}[unit]
    return re.findall(pattern, text)


@pytest.mark.parametrize("unit", ["character", "word", "line"])
def test_block_tree_finds_every_cut(unit):
    texts = ["", "a", "  \n", " one  two\n\nthree é日\U0001f600 four \n", "x" * 50 + " y\n" + "ü" * 40, "ab cd\nef " * 30]
    for text in texts:
        parts = units(text, unit)
        for block in (1, 7, 1024):
            tree = fill_middle.BlockTree(text.encode(), unit, block)
            assert (tree.n_units, tree.n_chars) == (len(parts), len(text))
            assert [tree.chars_before(k) for k in range(len(parts) + 1)] == [len("".join(parts[:k])) for k in range(len(parts) + 1)]


def plain_middle(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(text)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return doc_id, n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_equal_plain_slices_and_restore_the_text(spark, odd_docs, odd_rows, no_docs):
    marks = [(i, t) for i, t in enumerate(["<P", "S>M><", "a<M>b", "<<P<S<M", "\U0001f600" * 9, "<P>", "é<"] * 9, 100)]
    made = fill_middle.fill_in_middle(odd_docs.select("doc_id", "text", "kept").union(spark.createDataFrame(marks, "doc_id long, text string").selectExpr("*", "'x'")))
    want = Counter(plain_middle(i, t) for i, t in [r[:2] for r in odd_rows] + marks)
    got = made.withColumn("restored", fill_middle.restore(F.col("output"), F.col("form"))).collect()
    assert Counter(tuple(r)[:-1] for r in got) == want
    texts = Counter(t or "" for _, t in [r[:2] for r in odd_rows] + marks)
    assert Counter(r.restored for r in got) == texts
    assert {"plain", "psm", "spm"} == {r.form for r in got}
    assert fill_middle.fill_in_middle(no_docs).count() == 0


# Credentials here are random strings made up for the tests.
KEY = "AKIA" + "Q7RZ2M4K9TX8WB3C"
HEX = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
RANDOM = "vT9xQ2mL7kRz4WpB8nYc"


@pytest.mark.parametrize(
    ("text", "found"),
    [
        (None, []),
        ("", []),
        ("é password = 'abcdefgh' and PassWord:short", [("assign", "password = 'abcdefgh")]),
        ("api-key: 12345678 apikey=12345678", [("assign", "apikey=12345678")]),
        ("toKen=abcdefghij ſecret=abcdefghij", []),
        ('token="short" secret : "ab.cd/ef+gh="', [("assign", 'secret : "ab.cd/ef+gh=')]),
        ('password="token:12345678"', []),
        (f"{KEY} AKIA123", [("access", KEY)]),
        (f"token = {HEX}", [("assign", f"token = {HEX}"), ("hex", HEX)]),
        (f"Authorization: Bearer {RANDOM}", [("novel", RANDOM)]),
        (f"the build {RANDOM} passed", []),
        ("the credentials for thedocumentation2 and thedocumentation2", []),
    ],
)
def test_secrets_found_in_a_text(text, found):
    text = text or ""
    known = secret_scan.known_spans(text)
    novelty = secret_scan.Novelty(["river", "stone", "thedocumentation"])
    spans = [*known, *novelty.spans(text, known)]
    assert [(kind, text[a:b]) for a, b, kind in spans] == found


def test_secrets_of_a_table(spark, odd_docs, no_docs):
    rows = spark.createDataFrame([(50, f"日本 token = {HEX}\nAuthorization: Bearer {RANDOM}")], "doc_id long, text string")
    got = secret_scan.find_secrets(odd_docs.select("doc_id", "text").union(rows)).collect()
    assert len(got) == odd_docs.count() + 1
    assert [tuple(s) for r in got for s in r.spans] == [(3, 51, "assign"), (11, 51, "hex"), (74, 94, "novel")]
    assert secret_scan.find_secrets(no_docs).count() == 0


def test_frequent_items_are_counted_over_all_partitions(spark):
    values = spark.range(9000, numPartitions=200).selectExpr("CASE WHEN id % 3 = 0 THEN 'a' WHEN id % 7 = 0 THEN 'b' WHEN id % 5 > 0 THEN cast(id AS string) END AS v")
    top = {r["item"]: r["count"] for r in frequent_items(values, 2, 16384).collect()}
    assert top == {"a": 3000, "b": 857}
