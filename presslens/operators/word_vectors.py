"""Dense vectors of words, learnt from the company they keep, and of the texts made of them.

Words that stand near each other are counted in one pass. Positive pointwise
mutual information turns the counts into a sparse word-by-word matrix, whose
leading components give each word a short vector: words used alike lie close
together. A text's vector is the weighted sum of those of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslens.operators.features import analyser_terms
from presslens.operators.pca import principal_components
from presslens.session import bounded_broadcast, checkpoint

SIZE = 200
# Words on each side that count as near.
WINDOW = 5
# Texts whose pairs of words a task holds at a time.
TEXTS_AT_ONCE = 1000
# Weak components are of little use for classification, so a residual of this share of the first is enough.
TOLERANCE = 0.02


def near_counts(docs: DataFrame, stop: list[str], vocab: DataFrame, window: int = WINDOW) -> DataFrame:
    """(idx, column_index, n): how often two vocabulary words stand within ``window`` places of each other, in either order.

    Both words are given by their columns. Other words keep their places in the
    text. Tasks count the pairs of some texts at a time as numbers, so only
    counts are shuffled, each pair in one order.
    """
    rows = vocab.select("column_index", "term").orderBy("column_index").collect()
    shared, n_words = docs.sparkSession.sparkContext.broadcast([r["term"] for r in rows]), max(len(rows), 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(shared.value, pa.string())
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                texts = batch.column(0).slice(at, TEXTS_AT_ONCE)
                word = pc.fill_null(pc.index_in(texts.flatten(), value_set=known), -1).to_numpy().astype(np.int64)
                text = np.repeat(np.arange(len(texts)), pc.fill_null(texts.value_lengths(), 0).to_numpy())
                pairs = []
                for d in range(1, window + 1):
                    a, b = word[:-d], word[d:]
                    near = (text[:-d] == text[d:]) & (a >= 0) & (b >= 0)
                    pairs.append(np.minimum(a, b)[near] * n_words + np.maximum(a, b)[near])
                pair, n = np.unique(np.concatenate(pairs), return_counts=True)
                yield pa.RecordBatch.from_pydict({"pair": pair, "n": n})

    toks = docs.select(analyser_terms("clean_text", stop).alias("_tok"))
    counts = toks.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    low, high = F.floor(F.col("pair") / n_words).cast("int"), (F.col("pair") % n_words).cast("int")
    placed = counts.select(low.alias("a"), high.alias("b"), "n")
    # A word near itself counts from both sides.
    sides = F.when(F.col("a") == F.col("b"), F.array(F.struct("a", "b", (2 * F.col("n")).alias("n")))).otherwise(
        F.array(F.struct("a", "b", "n"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "n"))
    )
    return placed.select(F.inline(sides)).toDF("idx", "column_index", "n")


def mutual_information(near: DataFrame) -> DataFrame:
    """(idx, column_index, weight): positive pointwise mutual information of counted neighbours."""
    counts = checkpoint(near)
    alone = checkpoint(counts.groupBy("idx").agg(F.sum("n").alias("m")))
    total = alone.agg(F.sum("m")).first()[0] or 0
    sizes = [bounded_broadcast(alone.select(F.col("idx").alias(c), F.col("m").alias(f"m_{c}"))) for c in ("idx", "column_index")]
    placed = counts.join(sizes[0], "idx").join(sizes[1], "column_index")
    information = F.log(F.col("n") * F.lit(float(total)) / F.col("m_idx") / F.col("m_column_index"))
    return placed.select("idx", "column_index", information.alias("weight")).where("weight > 0")


def learn(docs: DataFrame, stop: list[str], vocab: DataFrame, size: int = SIZE) -> np.ndarray:
    """A vector for every vocabulary word, in the order of ``column_index``, from cleaned texts.

    The result has ``size`` columns, or as many as there are words. Those beyond
    the rank of the matrix are zero, and so are words that stand alone.
    """
    n_words = vocab.count()
    vectors = np.zeros((n_words, min(size, n_words)))
    information = checkpoint(mutual_information(near_counts(docs, stop, vocab)))
    found = principal_components(information, n_words, n_words, vectors.shape[1], tol=TOLERANCE)
    # The square root of the singular values keeps strong components from hiding the others.
    vectors[:, : found.vectors.shape[1]] = found.vectors * found.eigenvalues**0.25
    return vectors


def as_table(vectors: np.ndarray, vocab: DataFrame) -> DataFrame:
    """(term, vector) of the vocabulary."""
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = vocab.sparkSession.createDataFrame(rows, "column_index int, vector array<double>")
    return vocab.select("term", "column_index").join(found, "column_index").select("term", "vector")


def text_vectors(docs: DataFrame, weights: DataFrame, vectors: np.ndarray) -> DataFrame:
    """``docs`` with ``features``: the weighted sum of the word vectors, of length 1; zeros for texts without known words.

    ``weights`` has idx, column_index and weight.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    @F.arrow_udf("array<double>")
    def combine(columns: pa.Array, values: pa.Array) -> pa.Array:
        table, out = shared.value, []
        for c, v in zip(columns, values):
            total = v.values.to_numpy() @ table[c.values.to_numpy()] if c.is_valid else np.zeros(table.shape[1])
            out.append(total / (np.linalg.norm(total) or 1.0))
        return pa.array(out, pa.list_(pa.float64()))

    entries = weights.groupBy("idx").agg(F.collect_list(F.struct("column_index", "weight")).alias("_e"))
    joined = docs.join(entries, "idx", "left")
    made = combine(F.col("_e.column_index"), F.col("_e.weight"))
    return joined.select(*docs.columns, array_to_vector(made).alias("features"))
