"""Remedies for classes of unequal size: which training rows count, and how much."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presslens.operators.ordering import running_before
from presslens.operators.split import order_key
from presslens.session import bounded_broadcast

REMEDIES = ("none", "undersample", "oversample", "weights")


def remedy_rows(train_docs: DataFrame, seed: int, label: str = "publication") -> DataFrame:
    """(remedy, idx, label, repeats, fit_weight) of the training rows that each remedy uses.

    ``undersample`` takes as many rows of each class as the smallest has, chosen
    by a seeded hash. ``oversample`` repeats rows until each class has as many
    as the largest, any two of a class differing by one repeat at most.
    ``weights`` takes all, with weight N / (K * n) for N rows, K classes and n
    rows of the class. A repeated row is one row with a larger weight.
    """
    everything = Window.partitionBy()
    sizes = train_docs.groupBy(label).agg(F.count(F.lit(1)).alias("_n")).select(
        label, "_n", F.min("_n").over(everything).alias("_least"), F.max("_n").over(everything).alias("_most"),
        (F.sum("_n").over(everything) / F.count("_n").over(everything)).alias("_mean"),
    )
    keyed = train_docs.select("idx", label, order_key(seed, "remedy").alias("_h"))
    ranked = running_before(keyed, [label], ["_h", "idx"], out="_rank").join(bounded_broadcast(sizes), label)
    one = F.lit(1).cast("bigint")
    under = (F.col("_rank") < F.col("_least")).cast("bigint")
    over = F.floor(F.col("_most") / F.col("_n")) + (F.col("_rank") < F.col("_most") % F.col("_n")).cast("bigint")
    used = {"none": (one, one), "undersample": (under, under), "oversample": (over, over), "weights": (one, F.col("_mean") / F.col("_n"))}
    choices = [
        F.struct(F.lit(name).alias("remedy"), repeats.alias("repeats"), weight.cast("double").alias("fit_weight"))
        for name, (repeats, weight) in used.items()
    ]
    return ranked.select("idx", label, F.inline(F.array(*choices))).where("repeats > 0")
