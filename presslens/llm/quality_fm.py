"""Quality classifier: a factorisation machine over hashed words, structure and metadata.

The features of a text are its words hashed into buckets, binned statistics of
its structure (symbols, capitals, repeated words and lines, and so on) and
binned numeric metadata. The machine adds a weight per feature and a low-rank
interaction of every pair of features. The sum over all pairs equals half of
(square of sums - sum of squares), so a text is scored in linear time.

Training takes a bounded sample of labelled rows, whose features the executors
compute; the model is a few megabytes and is broadcast for scoring.
"""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens.llm.common import read_table

WORD_BUCKETS = 2**14
BINS = 24
RANK = 8
# Labelled rows used for training: those with the smallest hash of their id.
MAX_TRAINING_ROWS = 8_000
EPOCHS = 12
THRESHOLD = 0.7
HELD_OUT = 2

SYMBOLS, CLOSERS, DIGITS = b"#*$%&|<>", b"!?.,;:", b"0123456789"
CAPITALS = bytes(range(65, 91))
N_STATISTICS = 10


def statistics(data: bytes, words: list[bytes]) -> list[float]:
    """Structure of a text as shares from 0 to 1."""
    n, chars = len(words), max(len(data), 1)
    share = lambda kind: (len(data) - len(data.translate(None, kind))) / chars
    distinct = Counter(words)
    lines = [x for x in data.split(b"\n") if x.strip()]
    return [
        min(math.log1p(n) / 12, 1.0),
        share(SYMBOLS),
        share(CAPITALS),
        share(DIGITS),
        share(CLOSERS),
        min(sum(map(len, words)) / max(n, 1) / 24, 1.0),
        len(distinct) / max(n, 1),
        max(distinct.values(), default=0) / max(n, 1),
        1 - len(set(lines)) / max(len(lines), 1),
        sum(map(bytes.__eq__, words, words[1:])) / max(n, 1),
    ]


def features(text: str | None, metadata: Sequence[float | None]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values. Words share a length of one; each statistic is one of its bins."""
    data = (text or "").encode()
    words = data.split()
    buckets = np.fromiter(map(crc32, words), np.uint32, len(words)) % WORD_BUCKETS
    index, count = np.unique(buckets, return_counts=True)
    value = np.log1p(count)
    value /= max(np.sqrt(value @ value), 1e-9)
    told = statistics(data, words) + [0.0 if x is None or x != x or x < 0 else min(math.log1p(x) / 20, 1.0) for x in metadata]
    bins = [WORD_BUCKETS + i * BINS + min(int(math.sqrt(x) * BINS), BINS - 1) for i, x in enumerate(told)]
    at = np.concatenate([index.astype(np.int32), np.array(bins, np.int32)])
    return at, np.concatenate([value, np.full(len(bins), 0.5)]).astype(np.float32)


class FactorisationMachine:
    """Logistic factorisation machine, trained with AdaGrad on small batches."""

    def __init__(self, n_features: int, rank: int = RANK, seed: int = 1):
        self.bias = 0.0
        self.table = np.zeros((n_features, rank + 1), np.float32)
        self.table[:, 1:] = np.random.default_rng(seed).normal(0, 0.02, (n_features, rank))

    def margins(self, at: np.ndarray, value: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Margins of texts whose features lie one after another from ``starts`` on."""
        terms = self.table[at] * value[:, None]
        sums = np.add.reduceat(terms, starts, axis=0)
        squares = np.add.reduceat(np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), starts)
        return self.bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - squares), sums, terms

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = EPOCHS, rate: float = 0.1, decay: float = 1e-5):
        seen, seen_bias = np.full_like(self.table, 1e-6), 1e-6
        balance = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-6), 0.5 / max(1 - labels.mean(), 1e-6))
        order = np.random.default_rng(2)
        for _ in range(epochs):
            for batch in np.array_split(order.permutation(len(rows)), max(1, len(rows) // 64)):
                at, value = (np.concatenate([rows[i][k] for i in batch]) for k in (0, 1))
                lengths = np.array([len(rows[i][0]) for i in batch])
                margin, sums, terms = self.margins(at, value, np.cumsum(lengths) - lengths)
                error = (1 / (1 + np.exp(-margin)) - labels[batch]) * balance[batch] / len(batch)
                slope = np.repeat(sums, lengths, axis=0) - terms
                slope[:, 0] = 1.0
                slope *= (np.repeat(error, lengths) * value)[:, None]
                touched, place = np.unique(at, return_inverse=True)
                total = decay * self.table[touched]
                np.add.at(total, place, slope)
                seen[touched] += total**2
                self.table[touched] -= rate * total / np.sqrt(seen[touched])
                seen_bias += error.sum() ** 2
                self.bias -= rate * error.sum() / math.sqrt(seen_bias)
        return self

    def score(self, text: str | None, metadata: Sequence[float | None]) -> float:
        at, value = features(text, metadata)
        margin = self.margins(at, value, np.zeros(1, np.int64))[0][0]
        return float(1 / (1 + math.exp(-max(-30.0, min(30.0, margin)))))


def held_out(doc_id: Column) -> Column:
    """Whether a row is kept from training: one in four, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == HELD_OUT, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, meta_cols: Sequence[str] = (), id_col: str = "doc_id", text_col: str = "text") -> FactorisationMachine:
    """Fit the machine on labelled rows outside the held-out part, at most MAX_TRAINING_ROWS.

    Without rows of both labels every text scores one half.
    """

    @F.arrow_udf("struct<at:array<int>,value:array<float>>")
    def featured(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        found = [features(t.as_py(), m) for t, m in zip(texts, metadata.to_pylist())]
        return pa.array([{"at": a, "value": v} for a, v in found], pa.struct([("at", pa.list_(pa.int32())), ("value", pa.list_(pa.float32()))]))

    marked = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("label"))
    chosen = (
        marked.where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull())
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(MAX_TRAINING_ROWS)
    )
    texts = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"), _metadata(meta_cols).alias("metadata"))
    rows = (
        texts.join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "label", featured("text", "metadata").alias("x"))
        .orderBy("doc_id", F.xxhash64("x"))
        .limit(2 * MAX_TRAINING_ROWS)
        .toArrow()
        .to_pylist()
    )
    machine = FactorisationMachine(WORD_BUCKETS + (N_STATISTICS + len(meta_cols)) * BINS)
    y = np.array([r["label"] for r in rows], np.float32)
    if len(set(y.tolist())) < 2:
        machine.table[:] = 0
        return machine
    return machine.fit([(np.array(r["x"]["at"], np.int32), np.array(r["x"]["value"], np.float32)) for r in rows], y)


def _metadata(meta_cols: Sequence[str]) -> Column:
    return F.array(*[F.col(f"`{c}`").cast("double") for c in meta_cols]).cast("array<double>")


# The machine of this Python worker, kept from task to task, by run.
_worker: dict[str, FactorisationMachine] = {}


def worker_machine(run: str, shared: Broadcast) -> FactorisationMachine:
    if run not in _worker:
        _worker.clear()
        _worker[run] = shared.value
    return _worker[run]


def scorer(spark: SparkSession, machine: FactorisationMachine):
    """A column function (text, metadata array) giving the score from 0 to 1."""
    shared, run = spark.sparkContext.broadcast(machine), uuid.uuid4().hex

    @F.arrow_udf("double")
    def score(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        fm = worker_machine(run, shared)
        return pa.array([fm.score(t.as_py(), m) for t, m in zip(texts, metadata.to_pylist())], pa.float64())

    return score


def with_scores(docs: DataFrame, machine: FactorisationMachine, meta_cols: Sequence[str] = (), text_col: str = "text", out: str = "score") -> DataFrame:
    """The documents with the score of each whole text. Null texts score like empty ones."""
    return docs.withColumn(out, scorer(docs.sparkSession, machine)(F.col(f"`{text_col}`"), _metadata(meta_cols)))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, meta_cols: Sequence[str] = ()) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns."""
    machine = train(docs, labels, meta_cols)
    return docs.where(scorer(docs.sparkSession, machine)(F.col("text"), _metadata(meta_cols)) >= threshold)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, with the length in characters as metadata."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    scored = with_scores(docs, train(docs, labels, ["n_chars"]), ["n_chars"])
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
