"""Multinomial naive Bayes on long TF-IDF tables.

The model is two small tables: class priors (unsmoothed, n_c / N) and per
class-term log-probabilities with additive smoothing. Fitting is two
aggregates over the weights; prediction joins the test weights with the
broadcast model (a row for each vocabulary term, a column for each class) and
sums per document, staying in the idx partitioning of the weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presslens.session import bounded_broadcast, checkpoint


def priors(train_docs: DataFrame, label: str = "publication", weight: str | None = None) -> DataFrame:
    """(label, n_docs, log_prior) with log_prior = ln(n_docs / N), or the same share of the summed ``weight``."""
    mass = F.sum(weight) if weight else F.count(F.lit(1))
    counts = train_docs.groupBy(label).agg(F.count(F.lit(1)).alias("n_docs"), mass.alias("_mass"))
    share = F.col("_mass") / F.sum("_mass").over(Window.partitionBy())
    return counts.select(label, "n_docs", F.log(share).alias("log_prior"))


def class_term_sums(train_weights: DataFrame, train_docs: DataFrame, label: str = "publication") -> DataFrame:
    """(label, term, s): summed weights of a term over a class's training documents."""
    return (
        train_weights.join(train_docs.select("idx", label), "idx")
        .groupBy(label, "term")
        .agg(F.sum("weight").alias("s"))
    )


def log_likelihoods(
    sums: DataFrame, vocab: DataFrame, classes: list[str], alpha: float, label: str = "publication"
) -> DataFrame:
    """(label, term, log_theta) for every class and vocabulary term."""
    grid = vocab.select("term").withColumn(label, F.explode(F.array(*[F.lit(c) for c in classes])))
    full = grid.join(sums, [label, "term"], "left").withColumn("s", F.coalesce("s", F.lit(0.0)))
    n_vocab = F.count(F.lit(1)).over(Window.partitionBy(label))
    denominator = F.sum("s").over(Window.partitionBy(label)) + F.lit(alpha) * n_vocab
    return full.select(label, "term", F.log((F.col("s") + F.lit(alpha)) / denominator).alias("log_theta"))


def best_prior_class(prior: DataFrame, label: str = "publication") -> str:
    """The class of highest prior, ties to the smallest name."""
    return prior.orderBy(F.desc("log_prior"), F.asc(label)).first()[label]


def predict(
    test_weights: DataFrame,
    test_docs: DataFrame,
    prior: DataFrame,
    loglik: DataFrame,
    label: str = "publication",
) -> DataFrame:
    """(idx, label, predicted): argmax of log prior + sum of weight * log_theta, ties to the smallest class."""
    prior = checkpoint(prior)
    classes = [(r[label], r["log_prior"]) for r in prior.where(F.col(label).isNotNull()).collect()]
    # One row for each term, with a column for each class, so a document's terms are not multiplied by the classes.
    theta = [F.sum(F.when(F.col(label) == c, F.col("log_theta"))).alias(f"_t{i}") for i, (c, _) in enumerate(classes)]
    model = bounded_broadcast(checkpoint(loglik.groupBy("term").agg(*theta)))
    scores = test_weights.join(model, "term").groupBy("idx").agg(
        *[F.sum(F.col("weight") * F.col(f"_t{i}")).alias(f"_s{i}") for i in range(len(classes))]
    )
    costs = [
        F.when(F.col(f"_s{i}").isNotNull(), F.struct((-F.col(f"_s{i}") - F.lit(p)).alias("cost"), F.lit(c).alias("cls")))
        for i, (c, p) in enumerate(classes)
    ]
    top = scores.select("idx", F.array_min(F.array(*costs))["cls"].alias("_pred"))
    fallback = best_prior_class(prior, label)
    return test_docs.select("idx", label).join(top, "idx", "left").select(
        "idx", label, F.coalesce("_pred", F.lit(fallback)).alias("predicted")
    )
