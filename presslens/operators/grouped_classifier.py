"""One naive Bayes classifier for every group of documents, all fitted by the same job.

Vocabulary, idf, priors and term probabilities carry the group as a further
key, so the number of jobs does not depend on the number of groups. A term
that an outlet never used has the same smoothed probability throughout, so
only sums above zero are kept: a document's score starts from what it would
have without any used term, and each used term adds to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presslens.operators.features import l2_normalise
from presslens.session import bounded_broadcast, checkpoint, settle


def most_frequent(stats: DataFrame, group: str, n: int) -> DataFrame:
    """The ``n`` terms of highest tf in each group, ties by term.

    A histogram of frequencies gives the lowest one that can enter, so only the
    terms that reach it are ranked.
    """
    above = F.sum("_n").over(Window.partitionBy(group).orderBy(F.desc("tf"))) - F.col("_n")
    lowest = (
        stats.groupBy(group, "tf").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_above", above).where(F.col("_above") < n)
        .groupBy(group).agg(F.min("tf").alias("_lowest"))
    )
    reaching = stats.join(F.broadcast(lowest), group).where(F.col("tf") >= F.col("_lowest")).drop("_lowest")
    rank = F.row_number().over(Window.partitionBy(group).orderBy(F.desc("tf"), F.asc("term")))
    return reaching.withColumn("_r", rank).where(F.col("_r") <= n).drop("_r")


def fit_and_predict(
    counts: DataFrame, docs: DataFrame, group: str, alpha: float = 0.5, max_features: int = 20000, label: str = "publication"
) -> tuple[DataFrame, DataFrame]:
    """Predictions for the test documents of every group, and the summed train weights behind them.

    ``docs`` has group, idx, label and part; ``counts`` has idx, term and count. It may
    have the columns of ``docs`` too, which saves a shuffle of all terms.
    Returns (group, idx, label, predicted) and (group, label, term, s).
    """
    known = {group, label, "part"} <= set(counts.columns)
    counts = settle(counts if known else counts.join(docs, "idx"), "term-counts", "zstd")
    sizes = docs.where("part = 'train'").groupBy(group, label).agg(F.count(F.lit(1)).alias("_docs"))
    n_train = sizes.groupBy(group).agg(F.sum("_docs").alias("_n_train"))
    stats = checkpoint(
        counts.where("part = 'train'").groupBy(group, "term").agg(F.sum("count").alias("tf"), F.count(F.lit(1)).alias("df"))
    )
    idf = F.log((1.0 + F.col("_n_train")) / (1.0 + F.col("df"))) + 1.0
    vocab = checkpoint(most_frequent(stats, group, max_features).join(F.broadcast(n_train), group).select(group, "term", idf.alias("idf")))
    raw = counts.join(bounded_broadcast(vocab), [group, "term"]).withColumn("raw", F.col("count") * F.col("idf"))
    weights = settle(l2_normalise(raw).select(group, "idx", label, "part", "term", "weight"), "term-weights")

    sums = checkpoint(weights.where("part = 'train'").groupBy(group, label, "term").agg(F.sum("weight").alias("s")))
    n_terms = vocab.groupBy(group).agg(F.count(F.lit(1)).alias("_n_terms"))
    totals = sums.groupBy(group, label).agg(F.sum("s").alias("_total"))
    mass = F.coalesce("_total", F.lit(0.0)) + alpha * F.coalesce("_n_terms", F.lit(0))
    classes = sizes.join(n_train, group).join(n_terms, group, "left").join(totals, [group, label], "left").select(
        group,
        F.col(label).alias("_cls"),
        F.log(F.col("_docs") / F.col("_n_train")).alias("_prior"),
        F.when(mass > 0, F.log(alpha / mass)).otherwise(0.0).alias("_unused"),
    )

    test = weights.where("part = 'test'")
    known = test.groupBy("idx").agg(F.sum("weight").alias("_w"))
    start = (
        docs.where("part = 'test'").join(known, "idx", "left").join(bounded_broadcast(checkpoint(classes)), group)
        .select("idx", "_cls", (F.col("_prior") + F.coalesce("_w", F.lit(0.0)) * F.col("_unused")).alias("_score"))
    )
    used = bounded_broadcast(sums.withColumnRenamed(label, "_cls"))
    gains = test.select(group, "idx", "term", "weight").join(used, [group, "term"]).groupBy("idx", "_cls").agg(
        F.sum(F.col("weight") * F.log1p(F.col("s") / alpha)).alias("_score")
    )
    scores = start.unionByName(gains).groupBy("idx", "_cls").agg(F.sum("_score").alias("_score"))
    best = scores.groupBy("idx").agg(F.min(F.struct((-F.col("_score")).alias("cost"), "_cls"))["_cls"].alias("predicted"))
    return docs.where("part = 'test'").join(best, "idx").select(group, "idx", label, "predicted"), sums
