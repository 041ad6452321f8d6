"""Exact ranks, running sums and quantiles that stay balanced under skew.

A window partitioned by a class puts every row of that class into one task,
which fails when one class holds a third of the data. Here rows are range
partitioned on (group, order) so a hot group spreads over many tasks; each
task numbers its own slice, and a small table of per-slice totals turns the
local numbers into exact global ones. The numbered rows are checkpointed so
that the slice layout used for the totals is the one the rows carry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presslens.session import bounded_broadcast, checkpoint


def _n_slices(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def running_before(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    weight: str | Column | None = None,
    out: str = "before",
) -> DataFrame:
    """Add ``out`` = sum of ``weight`` (1 per row by default) over the rows that
    come earlier in the same group by ``order_cols``.

    The order must be total inside a group (add a unique key as the last order
    column). With weight 1 the result is the exact 0-based rank.
    """
    group_cols = list(group_cols)
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    w = F.lit(1) if weight is None else (F.col(weight) if isinstance(weight, str) else weight)
    keyed = (
        df.withColumn("_w", w.cast("long"))
        .repartitionByRange(_n_slices(df), *[F.col(c) for c in group_cols], *order)
        .withColumn("_slice", F.spark_partition_id())
    )
    local = Window.partitionBy("_slice", *group_cols).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    keyed = checkpoint(keyed.withColumn("_local", F.coalesce(F.sum("_w").over(local), F.lit(0))))
    totals = keyed.groupBy("_slice", *group_cols).agg(F.sum("_w").alias("_total"))
    earlier = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_total").over(earlier), F.lit(0))).drop(
        "_total"
    )
    joined = keyed.join(bounded_broadcast(offsets), ["_slice", *group_cols], "inner")
    return joined.withColumn(out, F.col("_offset") + F.col("_local")).drop(
        "_w", "_slice", "_local", "_offset"
    )


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float],
) -> DataFrame:
    """Quantiles by linear interpolation at position p*(n-1) of the sorted values.

    Values are first reduced to a histogram (value, count) with map-side
    partial aggregation, so high-cardinality and skewed groups stay cheap.
    Returns (group_cols..., p, value); null values are ignored.
    """
    group_cols = list(group_cols)
    if not group_cols:
        quantiles = exact_quantiles(df.withColumn("_all", F.lit(0)), ["_all"], value_col, probs)
        return quantiles.drop("_all")
    hist = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count(F.lit(1)).alias("_cnt"))
    )
    hist = running_before(hist, group_cols, [value_col], weight="_cnt", out="_before")
    sizes = hist.groupBy(*group_cols).agg(F.sum("_cnt").alias("_n"))
    hist = hist.join(bounded_broadcast(sizes), group_cols, "inner")
    p_arr = F.array(*[F.lit(float(p)) for p in probs])
    pos = F.col("p") * (F.col("_n") - 1)
    lo = F.floor(pos).cast("long")
    hi = F.ceil(pos).cast("long")

    def covers(rank: Column) -> Column:
        return (F.col("_before") <= rank) & (rank < F.col("_before") + F.col("_cnt"))

    hits = (
        hist.withColumn("p", F.explode(p_arr))
        .withColumn("_lo_hit", covers(lo))
        .withColumn("_hi_hit", covers(hi))
        .where(F.col("_lo_hit") | F.col("_hi_hit"))
        .withColumn("_frac", pos - lo)
    )
    v = F.col(value_col).cast("double")
    agg = hits.groupBy(*group_cols, "p").agg(
        F.max(F.when(F.col("_lo_hit"), v)).alias("_vlo"),
        F.max(F.when(F.col("_hi_hit"), v)).alias("_vhi"),
        F.max("_frac").alias("_frac"),
    )
    return agg.select(
        *group_cols,
        "p",
        (F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))).alias("value"),
    )
