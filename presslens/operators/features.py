"""Bag-of-words and TF-IDF features as long (idx, term, value) tables.

Documents arrive hash-partitioned by idx (from the dedup or the split join),
so per-document counts and L2 norms are computed without another exchange.
The vocabulary is capped at ``max_features`` terms; that bounded table is what
gets broadcast to the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presslens.functions.text import analyser_tokens, ngrams, without_words


def analyser_terms(clean: str | Column, stop: list[str], ngram: str = "1-1") -> Column:
    """Vectoriser terms of a cleaned text: tokens, stopwords removed, then n-grams."""
    return ngrams(without_words(analyser_tokens(clean), stop), ngram)


def term_counts(
    docs: DataFrame, stop: list[str], ngram: str = "1-1", text_col: str = "clean_text", keep: tuple[str, ...] = ()
) -> DataFrame:
    """(idx, keep..., term, count) of every term in each document; ``docs`` has one row per idx.

    The terms of a document are sorted and equal neighbours counted inside its
    row, so no task holds the terms of more than one document.
    """
    toks = docs.select("idx", *keep, without_words(analyser_tokens(F.col(text_col)), stop).alias("_tok"))
    terms = toks.select("idx", *keep, F.sort_array(ngrams(F.col("_tok"), ngram)).alias("_s"))

    def starts_run(i: Column) -> Column:
        return (i == 0) | ~F.get("_s", i).eqNullSafe(F.get("_s", i - 1))

    # Where each run of equal terms starts, and the end of the last one.
    runs = terms.select("idx", *keep, "_s", F.filter(F.sequence(F.lit(0), F.size("_s")), starts_run).alias("_at"))
    n = F.size("_at") - 1
    counted = F.zip_with(
        F.slice("_at", 1, n), F.slice("_at", 2, n), lambda a, b: F.struct(F.get("_s", a).alias("term"), (b - a).alias("count"))
    )
    return runs.select("idx", *keep, F.inline(counted))


def term_stats(counts: DataFrame) -> DataFrame:
    """(term, tf, df): total occurrences and documents containing each term."""
    return counts.groupBy("term").agg(F.sum("count").cast("bigint").alias("tf"), F.count(F.lit(1)).alias("df"))


def vocabulary(counts: DataFrame, max_features: int | None = 20000, min_df: int = 1) -> DataFrame:
    """(term, tf, df, column_index): the max_features terms of highest tf, ties by term."""
    stats = term_stats(counts).where(F.col("df") >= min_df)
    order = [F.desc("tf"), F.asc("term")]
    top = stats.orderBy(*order).limit(max_features) if max_features else stats
    return top.withColumn("column_index", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))


def bag_of_words(counts: DataFrame, vocab: DataFrame) -> DataFrame:
    """(idx, term, column_index, count) restricted to the vocabulary."""
    return counts.join(F.broadcast(vocab.select("term", "column_index")), "term").select(
        "idx", "term", "column_index", "count"
    )


def with_idf(vocab: DataFrame, n_docs: int) -> DataFrame:
    """Vocabulary with idf = ln((1 + N) / (1 + df)) + 1."""
    return vocab.withColumn("idf", F.log((F.lit(1.0) + F.lit(n_docs)) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0))


def l2_normalise(df: DataFrame, value: str = "raw", out: str = "weight", doc_cols: tuple[str, ...] = ("idx",)) -> DataFrame:
    """Divide each value by the L2 norm of its document; drops all-zero documents."""
    norm = F.sqrt(F.sum(F.col(value) * F.col(value)).over(Window.partitionBy(*doc_cols)))
    return df.withColumn(out, F.col(value) / norm).where(F.col(out) > 0)


def tfidf(bow: DataFrame, vocab_idf: DataFrame) -> DataFrame:
    """(idx, term, column_index, idf, weight) with L2-normalised tf * idf."""
    j = bow.join(F.broadcast(vocab_idf.select("term", "idf")), "term").withColumn("raw", F.col("count") * F.col("idf"))
    return l2_normalise(j).select("idx", "term", "column_index", "idf", "weight")


def tf_l2(bow: DataFrame) -> DataFrame:
    """(idx, term, column_index, weight): counts L2-normalised per document."""
    return l2_normalise(bow.withColumn("raw", F.col("count").cast("double"))).select("idx", "term", "column_index", "weight")


def matrix_stats(n_docs: int, vocab: DataFrame, bow_train: DataFrame) -> DataFrame:
    """Size of the train document-term matrix in sparse (CSR) and dense storage."""
    v, z = vocab.count(), bow_train.count()
    spark = vocab.sparkSession
    cells = n_docs * v
    return spark.range(1).select(
        F.lit(n_docs).cast("bigint").alias("n_docs"),
        F.lit(v).cast("bigint").alias("n_vocab"),
        F.lit(z).cast("bigint").alias("nnz"),
        (F.lit(z) / F.lit(cells) if cells else F.lit(None)).cast("double").alias("density"),
        (F.lit(1.0) - F.lit(z) / F.lit(cells) if cells else F.lit(None)).cast("double").alias("sparsity"),
        F.lit(12 * z + 4 * (n_docs + 1)).cast("bigint").alias("sparse_bytes"),
        F.lit(8 * cells).cast("bigint").alias("dense_bytes"),
    )


def vocabulary_coverage(stats: DataFrame, caps: list[int]) -> DataFrame:
    """(k, coverage, tf_at_k, n_terms) for the caps not above the vocabulary size.

    Only the top max(caps) terms are ordered (a bounded top-k), the totals come
    from one aggregate.
    """
    totals = stats.agg(F.count(F.lit(1)).alias("n_terms"), F.sum("tf").alias("all_tf")).first()
    n_terms, all_tf = int(totals["n_terms"]), int(totals["all_tf"] or 0)
    kept = [k for k in caps if k <= n_terms]
    order = [F.desc("tf"), F.asc("term")]
    spark = stats.sparkSession
    if not kept:
        return spark.range(0).select(
            F.lit(0).alias("k"), F.lit(0.0).alias("coverage"), F.lit(0).cast("bigint").alias("tf_at_k"),
            F.lit(0).cast("bigint").alias("n_terms"),
        )
    top = stats.orderBy(*order).limit(max(kept))
    ranked = top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "tf",
        F.sum("tf").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
    )
    return ranked.where(F.col("rank").isin(kept)).select(
        F.col("rank").cast("int").alias("k"),
        (F.col("cum") / F.lit(all_tf)).alias("coverage"),
        F.col("tf").alias("tf_at_k"),
        F.lit(n_terms).cast("bigint").alias("n_terms"),
    )


def vocabulary_threshold(stats: DataFrame, max_features: int = 20000) -> DataFrame:
    """threshold = tf at rank max_features (or the smallest tf), with the terms reaching it."""
    n_terms = stats.count()
    order = [F.desc("tf"), F.asc("term")]
    if n_terms >= max_features:
        threshold = stats.orderBy(*order).limit(max_features).agg(F.min("tf")).first()[0]
    else:
        threshold = stats.agg(F.min("tf")).first()[0]
    return stats.agg(F.count_if(F.col("tf") >= F.lit(threshold)).cast("bigint").alias("n_at_or_above")).select(
        F.lit(threshold).cast("bigint").alias("threshold"), "n_at_or_above", F.lit(n_terms).cast("bigint").alias("n_terms")
    )


def rare_terms(stats: DataFrame) -> DataFrame:
    """Terms with df <= 1 and df <= 5, as counts and shares of the vocabulary."""
    a = stats.agg(
        F.count(F.lit(1)).alias("n_terms"),
        F.count_if(F.col("df") <= 1).cast("bigint").alias("n_df_le1"),
        F.count_if(F.col("df") <= 5).cast("bigint").alias("n_df_le5"),
    )
    return a.select(
        "n_terms",
        "n_df_le1",
        (F.col("n_df_le1") / F.col("n_terms")).alias("share_df_le1"),
        "n_df_le5",
        (F.col("n_df_le5") / F.col("n_terms")).alias("share_df_le5"),
    )


def vocabulary_by_min_df(stats: DataFrame, min_dfs: list[int]) -> DataFrame:
    """(min_df, n_terms) from one conditional aggregate."""
    a = stats.agg(*[F.count_if(F.col("df") >= m).cast("bigint").alias(f"_m{m}") for m in min_dfs])
    return a.select(
        F.explode(F.array(*[F.struct(F.lit(m).alias("min_df"), F.col(f"_m{m}").alias("n_terms")) for m in min_dfs])).alias("x")
    ).select("x.min_df", "x.n_terms")


def top_per_document(values: DataFrame, value: str, n: int = 10) -> DataFrame:
    """(idx, rank, term, value) of the n highest values per document, ties by term."""
    rank = F.row_number().over(Window.partitionBy("idx").orderBy(F.desc(value), F.asc("term")))
    return values.withColumn("rank", rank).where(F.col("rank") <= n).select("idx", "rank", "term", value)


def features_terms_column(docs: DataFrame, stop: list[str], ngram: str, text_col: str = "clean_text") -> DataFrame:
    """docs + ``terms``: the vectoriser terms of each document as an array."""
    toks = docs.withColumn("_tok", without_words(analyser_tokens(F.col(text_col)), stop))
    return toks.withColumn("terms", ngrams(F.col("_tok"), ngram)).drop("_tok")
