"""Reproducible train/test splits and cross-validation folds.

Rows are ordered by ``md5('<seed>:<idx>')``, a key any engine can compute, so
the same input and seed give the same parts whatever the partitioning. Exact
ranks inside each class come from the skew-safe ``running_before``; the
per-class quotas are computed on the small class-size table by largest
remainder, so the test part holds exactly ceil(share * N) rows and every
class is within one row of its share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presslens.operators.ordering import running_before
from presslens.session import bounded_broadcast


def order_key(seed: int, salt: str = "") -> Column:
    return F.md5(F.concat(F.lit(f"{seed}{salt}:"), F.col("idx").cast("string")))


def class_quotas(rows: DataFrame, share: float, label: str = "publication", within: tuple[str, ...] = ()) -> DataFrame:
    """(within..., label, n, quota): test rows per class by largest remainder."""
    sizes = rows.groupBy(*within, label).agg(F.count(F.lit(1)).alias("n"))
    exact = F.lit(share) * F.col("n")
    everything = Window.partitionBy(*within)
    q = (
        sizes.withColumn("_base", F.floor(exact))
        .withColumn("_rem", exact - F.col("_base"))
        .withColumn("_total", F.ceil(F.lit(share) * F.sum("n").over(everything)))
        .withColumn("_extra", F.col("_total") - F.sum("_base").over(everything))
        .withColumn("_order", F.row_number().over(everything.orderBy(F.desc("_rem"), F.asc(label))))
    )
    return q.select(
        *within, label, "n", (F.col("_base") + F.when(F.col("_order") <= F.col("_extra"), 1).otherwise(0)).cast("long").alias("quota")
    )


def stratified_split(
    rows: DataFrame, share: float = 0.3, seed: int = 42, label: str = "publication", within: tuple[str, ...] = ()
) -> DataFrame:
    """(within..., idx, label, part) with part 'test' for the first quota rows of each class in key order.

    With ``within`` columns every combination of their values is split on its own.
    """
    classes = [*within, label]
    keyed = rows.select(*within, "idx", label, order_key(seed).alias("_h"))
    ranked = running_before(keyed, classes, ["_h", "idx"], out="_r")
    quotas = bounded_broadcast(class_quotas(rows, share, label, within).select(*classes, "quota"))
    return ranked.join(quotas, classes).select(
        *within, "idx", label, F.when(F.col("_r") < F.col("quota"), "test").otherwise("train").alias("part")
    )


def random_split(rows: DataFrame, share: float = 0.3, seed: int = 42, label: str = "publication") -> DataFrame:
    """(idx, label, part) with the first ceil(share * N) rows in key order as test."""
    keyed = rows.select("idx", label, order_key(seed).alias("_h"))
    ranked = running_before(keyed, [], ["_h", "idx"], out="_r")
    total = rows.groupBy().agg(F.ceil(F.lit(share) * F.count(F.lit(1))).alias("_n_test")).first()[0]
    return ranked.select(
        "idx", label, F.when(F.col("_r") < F.lit(int(total)), "test").otherwise("train").alias("part")
    )


def stratified_folds(rows: DataFrame, k: int, seed: int = 42, label: str = "publication") -> DataFrame:
    """(idx, label, fold) with fold = rank inside the class modulo k, so class fold sizes differ by at most 1."""
    keyed = rows.select("idx", label, order_key(seed, ":fold").alias("_h"))
    ranked = running_before(keyed, [label], ["_h", "idx"], out="_r")
    return ranked.select("idx", label, (F.col("_r") % k).cast("int").alias("fold"))


def split_balance(assignments: DataFrame, classes: list[str], label: str = "publication") -> DataFrame:
    """(split, part, label, n, share) for every split, part and listed class; absent classes get 0."""
    counts = assignments.groupBy("split", "part", label).agg(F.count(F.lit(1)).alias("n"))
    grid = (
        assignments.select("split").distinct()
        .withColumn("part", F.explode(F.array(F.lit("train"), F.lit("test"))))
        .withColumn(label, F.explode(F.array(*[F.lit(c) for c in classes])))
    )
    full = grid.join(counts, ["split", "part", label], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
    total = F.sum("n").over(Window.partitionBy("split", "part"))
    return full.select("split", "part", label, "n", F.when(total > 0, F.col("n") / total).otherwise(F.lit(0.0)).alias("share"))


def leaked_rows(docs: DataFrame) -> DataFrame:
    """(idx, leaked) of the test rows: whether a train row is the same source article or has the same text.

    ``docs`` has idx, article_idx, clean_text and part. Each row has two keys,
    and those of the train rows are made distinct first, so copies that fill a
    large part of the corpus do not multiply.
    """
    keys = F.array(F.concat(F.lit("article "), F.col("article_idx").cast("string")), F.sha2("clean_text", 256))
    keyed = docs.select("idx", "part", F.explode(keys).alias("key"))
    seen = keyed.where("part = 'train'").select("key").distinct().withColumn("seen", F.lit(True))
    tested = keyed.where("part = 'test'").join(seen, "key", "left")
    return tested.groupBy("idx").agg(F.coalesce(F.bool_or("seen"), F.lit(False)).alias("leaked"))


def split_discrepancy(balance: DataFrame, label: str = "publication") -> DataFrame:
    """(split, max_abs_diff) of train versus test class shares."""
    wide = balance.groupBy("split", label).agg(
        F.sum(F.when(F.col("part") == "train", F.col("share"))).alias("_train"),
        F.sum(F.when(F.col("part") == "test", F.col("share"))).alias("_test"),
    )
    diff = F.abs(F.coalesce("_train", F.lit(0.0)) - F.coalesce("_test", F.lit(0.0)))
    return wide.groupBy("split").agg(F.max(diff).alias("max_abs_diff"))
