"""Classifier evaluation from a predictions table (idx, publication, predicted).

Everything is derived from the confusion counts, a table of at most
classes x classes rows, so evaluation costs one aggregate over the predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslens.session import checkpoint


def confusion(pred: DataFrame, classes: list[str], label: str = "publication") -> DataFrame:
    """(label, predicted, n) over the full class grid, zeros kept."""
    counts = pred.groupBy(label, "predicted").agg(F.count(F.lit(1)).alias("n"))
    arr = F.array(*[F.lit(c) for c in classes])
    grid = pred.sparkSession.range(1).select(F.explode(arr).alias(label)).withColumn("predicted", F.explode(arr))
    return grid.join(F.broadcast(counts), [label, "predicted"], "left").select(
        label, "predicted", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def per_class(conf: DataFrame, label: str = "publication") -> DataFrame:
    """(cls, tp, support, predicted_n, precision, recall, f1) from confusion counts."""
    # Each count tells of its true and of its predicted class, so one aggregate gives all and reads the predictions once.
    none = F.lit(0).cast("long")
    right = F.when(F.col(label) == F.col("predicted"), F.col("n")).otherwise(none)
    sides = F.array(
        F.struct(F.col(label).alias("cls"), right.alias("tp"), F.col("n").alias("support"), none.alias("predicted_n")),
        F.struct(F.col("predicted").alias("cls"), none.alias("tp"), none.alias("support"), F.col("n").alias("predicted_n")),
    )
    j = conf.select(F.inline(sides)).groupBy("cls").agg(*[F.sum(c).alias(c) for c in ("support", "predicted_n", "tp")])
    precision = F.when(F.col("predicted_n") > 0, F.col("tp") / F.col("predicted_n")).otherwise(F.lit(0.0))
    recall = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(F.lit(0.0))
    j = j.withColumn("precision", precision).withColumn("recall", recall)
    f1 = F.when(
        (F.col("precision") + F.col("recall")) > 0,
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    ).otherwise(F.lit(0.0))
    return j.withColumn("f1", f1)


def class_report(conf: DataFrame, label: str = "publication") -> DataFrame:
    """(label, precision, recall, f1, support) per class plus accuracy, macro and weighted averages."""
    pc = checkpoint(per_class(conf, label))
    total = pc.agg(F.sum("support").alias("t"), F.sum("tp").alias("c")).first()
    n, correct = int(total["t"] or 0), int(total["c"] or 0)
    acc = correct / n if n else 0.0
    rows = pc.select(F.col("cls").alias("label"), "precision", "recall", "f1", F.col("support").cast("bigint").alias("support"))
    macro = pc.agg(
        F.lit("macro avg").alias("label"), F.avg("precision").alias("precision"), F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"), F.lit(n).cast("bigint").alias("support"),
    )
    weighted = pc.agg(
        F.lit("weighted avg").alias("label"),
        *[(F.sum(F.col(m) * F.col("support")) / F.lit(n if n else 1)).alias(m) for m in ("precision", "recall", "f1")],
        F.lit(n).cast("bigint").alias("support"),
    )
    accuracy = pc.sparkSession.range(1).select(
        F.lit("accuracy").alias("label"), F.lit(acc).alias("precision"), F.lit(acc).alias("recall"),
        F.lit(acc).alias("f1"), F.lit(n).cast("bigint").alias("support"),
    )
    return rows.unionByName(accuracy).unionByName(macro).unionByName(weighted)


def scores(pred: DataFrame, label: str = "publication") -> DataFrame:
    """One row: accuracy and macro F1 over the classes that are true or predicted."""
    classes_true = pred.select(F.col(label).alias("c"))
    classes_pred = pred.select(F.col("predicted").alias("c"))
    both = classes_true.union(classes_pred).distinct()
    counts = pred.groupBy(label, "predicted").agg(F.count(F.lit(1)).alias("n"))
    tp = counts.where(F.col(label) == F.col("predicted")).select(F.col(label).alias("c"), F.col("n").alias("tp"))
    sup = counts.groupBy(F.col(label).alias("c")).agg(F.sum("n").alias("support"))
    prd = counts.groupBy(F.col("predicted").alias("c")).agg(F.sum("n").alias("predicted_n"))
    j = both.join(tp, "c", "left").join(sup, "c", "left").join(prd, "c", "left").fillna(0)
    p = F.when(F.col("predicted_n") > 0, F.col("tp") / F.col("predicted_n")).otherwise(0.0)
    r = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(0.0)
    f1 = F.when((p + r) > 0, 2 * p * r / (p + r)).otherwise(0.0)
    return j.agg(
        (F.sum("tp") / F.sum("support")).alias("accuracy"),
        F.avg(f1).alias("macro_f1"),
    )


def scores_by(pred: DataFrame, keys: list[str], label: str = "publication") -> DataFrame:
    """(keys..., n, accuracy, macro_f1, majority_share) for every combination of the keys, in one aggregate.

    Macro F1 is the mean over the classes that occur under the keys as true or as predicted.
    """
    counts = pred.groupBy(*keys, label, "predicted").agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(0).cast("long")
    right = F.when(F.col(label) == F.col("predicted"), F.col("n")).otherwise(none)
    sides = F.array(
        F.struct(F.col(label).alias("cls"), right.alias("tp"), F.col("n").alias("support"), none.alias("named")),
        F.struct(F.col("predicted").alias("cls"), none.alias("tp"), none.alias("support"), F.col("n").alias("named")),
    )
    classes = counts.select(*keys, F.inline(sides)).groupBy(*keys, "cls").agg(
        *[F.sum(c).alias(c) for c in ("tp", "support", "named")]
    )
    return classes.groupBy(*keys).agg(
        F.sum("support").alias("n"),
        (F.sum("tp") / F.sum("support")).alias("accuracy"),
        F.avg(2 * F.col("tp") / (F.col("support") + F.col("named"))).alias("macro_f1"),
        (F.max("support") / F.sum("support")).alias("majority_share"),
    )


def recall_of(pred: DataFrame, cls: str, label: str = "publication") -> F.Column:
    """Aggregate expression: share of rows of class ``cls`` predicted as ``cls``."""
    is_cls = F.col(label) == F.lit(cls)
    return F.count_if(is_cls & (F.col("predicted") == F.lit(cls))) / F.count_if(is_cls)


def majority(test_rows: DataFrame, label: str = "publication") -> DataFrame:
    """One row: majority class of the rows (ties to the smallest name), n_test and its share."""
    counts = test_rows.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(
        F.min_by(label, F.struct(-F.col("n"), F.col(label))).alias("majority"),
        F.sum("n").alias("n_test"),
        (F.max("n") / F.sum("n")).alias("baseline"),
    )
