"""How columns go together, pair by pair: rank correlation and association.

Both start from the joint counts of each pair of columns and from the counts
of each value alone. They are ordinary aggregates and joins keyed by pair and
value, so columns with as many values as rows, such as ids or whole bodies,
spread over all tasks.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from presslens.operators.ordering import running_before
from presslens.session import checkpoint


def joint_counts(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """(column_a, column_b, a, b, n) over the rows in which both columns are non-null, names in order.

    All columns must have the same type.
    """
    values = df.select(*[v.alias(c) for c, v in columns.items()])
    pairs = [
        F.when(
            F.col(a).isNotNull() & F.col(b).isNotNull(),
            F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.col(a).alias("a"), F.col(b).alias("b")),
        )
        for a, b in combinations(sorted(columns), 2)
    ]
    rows = values.select(F.inline(F.array_compact(F.array(*pairs))))
    return checkpoint(rows.groupBy("column_a", "column_b", "a", "b").agg(F.count(F.lit(1)).alias("n")))


PAIR = ["column_a", "column_b"]


def value_counts(joint: DataFrame) -> DataFrame:
    """(column_a, column_b, side, value, m): rows of each value of either column of a pair; side is a or b."""
    sides = F.array(*[F.struct(F.lit(s).alias("side"), F.col(s).alias("value")) for s in "ab"])
    return joint.select(*PAIR, "n", F.inline(sides)).groupBy(*PAIR, "side", "value").agg(F.sum("n").alias("m"))


def _with_sides(joint: DataFrame, sides: DataFrame, value: str) -> DataFrame:
    """Add ``value_a`` and ``value_b``: a column of ``sides`` for the values of both columns."""
    for s in "ab":
        side = sides.where(F.col("side") == s).select(*PAIR, F.col("value").alias(s), F.col(value).alias(f"{value}_{s}"))
        joint = joint.join(side, [*PAIR, s])
    return joint


def _every_pair(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    return df.sparkSession.createDataFrame(list(combinations(sorted(columns), 2)), "column_a string, column_b string")


def rank_correlation(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_a, column_b, spearman) for every pair of numeric columns.

    Equal values share the mean of the positions they take up. The result is
    null when a column is constant over the rows in which both are non-null.
    """
    whole = all(isinstance(df.schema[c].dataType, T.IntegralType) for c in columns)
    values = {c: F.col(c).cast("long" if whole else "double") for c in columns}
    joint = joint_counts(df, values)
    ranked = running_before(value_counts(joint), [*PAIR, "side"], ["value"], weight="m")
    sizes = ranked.where("side = 'a'").groupBy(*PAIR).agg(F.sum("m").alias("size"))
    # Distance of a value's rank from the middle rank, which is the mean of all ranks.
    away = F.col("before") + F.col("m") / 2 - F.col("size") / 2
    ranked = checkpoint(ranked.join(F.broadcast(sizes), PAIR).select(*PAIR, "side", "value", away.alias("away")))
    placed = _with_sides(joint, ranked, "away")

    def total(x: Column) -> Column:
        return F.sum(F.col("n") * x)

    a, b = F.col("away_a"), F.col("away_b")
    spread = F.sqrt(total(a * a)) * F.sqrt(total(b * b))
    found = placed.groupBy(*PAIR).agg(F.when(spread > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), total(a * b) / spread))).alias("spearman"))
    return _every_pair(df, values).join(found, PAIR, "left")


def association(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_a, column_b, n, cramers_v) for every pair of text columns, without bias correction.

    Values are told apart by 128-bit digests, so whole bodies can be compared.
    Combinations that never occur add their expected count to chi-squared;
    summed up, this leaves chi2 / n = sum(observed^2 / (rows of a * rows of b)) - 1
    over the combinations that do occur. The result is null when a column has
    fewer than two values.
    """
    values = {c: F.unhex(F.md5(c)) for c in columns}
    joint = joint_counts(df, values)
    alone = checkpoint(value_counts(joint))
    sizes = alone.groupBy(*PAIR).agg(
        F.sum(F.when(F.col("side") == "a", F.col("m"))).alias("n"),
        F.least(*[F.count_if(F.col("side") == s) for s in "ab"]).alias("fewest"),
    )
    share = F.col("n") / F.col("m_a") * (F.col("n") / F.col("m_b"))
    sums = _with_sides(joint, alone, "m").groupBy(*PAIR).agg(F.sum(share).alias("total"))
    strength = F.sqrt(F.greatest(F.lit(0.0), F.least(F.lit(1.0), (F.col("total") - 1) / (F.col("fewest") - 1))))
    found = sizes.join(sums, PAIR).select(*PAIR, "n", F.when(F.col("fewest") > 1, strength).alias("cramers_v"))
    return _every_pair(df, values).join(found, PAIR, "left").select(*PAIR, F.coalesce("n", F.lit(0)).cast("long").alias("n"), "cramers_v")
