"""Mixing sources to target weights by entropy balancing.

Each source has a target number of words. Among all document rates that meet
the targets, entropy balancing takes those closest to one copy each in
relative entropy. They have the form exp(lambda * size), with one multiplier
per source, capped at the largest number of copies. The multipliers solve a
convex dual, here by Newton steps over a histogram of sizes that Spark
aggregates; the rates are then rounded to whole copies.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens.llm.common import n_words_of, read_table, row_keys, settle, take_rows
from presslens.operators.ordering import running_before
from presslens.session import checkpoint

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MAX_COPIES = 2
# Newton stops when each source is this close to its target, relative to the target.
TOLERANCE = 1e-6
MAX_STEPS = 100


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_copies: int) -> DataFrame:
    """Words that the mix wants of each source.

    The sources, by code point with null last, get the weights in turn and
    divide ``share`` of all words. No source gives over ``max_copies`` times
    its words; the excess goes to the others by weight until none is above.
    Returns source, place, source_size, target.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("no_source", F.col("source").isNull())
    ranked = running_before(totals, [], ["no_source", "source"], out="place").drop("no_source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    ranked = settle(ranked.withColumn("weight", weight), "source-weights")
    most = F.col("source_size") * max_copies
    budget = share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    full, level, n_full = F.lit(False), 0.0, -1
    while True:
        given, open_weight, n = ranked.agg(
            F.sum(F.when(full, most).otherwise(0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight"))), F.count_if(full)
        ).first()
        if n == n_full or not open_weight:
            break
        n_full, level = n, (budget - given) / open_weight
        full = F.col("weight") * level >= most
    target = F.when(full, most.cast("double")).otherwise(F.col("weight") * level)
    return settle(ranked.select("source", "place", "source_size", target.alias("target")), "source-targets")


def solve_rates(cells: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """The multiplier of each source: (place, scale, lam), lam null where every rate is ``max_copies``.

    ``cells`` is the histogram (place, size, n). A Newton step that leaves the
    bracket of its source is replaced by a bisection, so the solution is
    always reached; more than MAX_STEPS steps raise an error.
    """
    scale = cells.groupBy("place").agg((F.sum(F.col("n") * F.pow("size", F.lit(2))) / F.sum(F.col("n") * F.col("size"))).alias("scale"))
    state = targets.where((F.col("target") > 0) & (F.col("target") < max_copies * F.col("source_size"))).join(scale, "place").select(
        "place", "target", "scale",
        F.lit(0.0).alias("lam"), F.lit(-1e6).alias("low"), F.lit(1e6).alias("high"), F.lit(False).alias("done"),
    )
    state = checkpoint(state)
    z = F.col("size") / F.col("scale")
    rate = F.exp(F.least(F.col("lam") * z, F.lit(50.0)))
    words = F.col("n") * F.col("size")
    for _ in range(MAX_STEPS):
        if state.where("not done").isEmpty():
            return state.select("place", "scale", "lam")
        sums = cells.join(state, "place").groupBy("place").agg(
            F.sum(words * F.least(rate, F.lit(float(max_copies)))).alias("value"),
            F.sum(F.when(rate < max_copies, words * z * rate).otherwise(0.0)).alias("slope"),
        )
        over = F.col("value") > F.col("target")
        low, high = F.when(over, F.col("low")).otherwise(F.col("lam")), F.when(over, F.col("lam")).otherwise(F.col("high"))
        newton = F.col("lam") - (F.col("value") - F.col("target")) / F.when(F.col("slope") > 0, F.col("slope"))
        inside = (newton > low) & (newton < high)
        close = F.abs(F.col("value") - F.col("target")) <= TOLERANCE * F.col("target")
        state = checkpoint(
            state.join(sums, "place").select(
                "place", "target", "scale",
                F.when(close, F.col("lam")).when(inside, newton).otherwise((low + high) / 2).alias("lam"),
                low.alias("low"), high.alias("high"), close.alias("done"),
            )
        )
    raise RuntimeError(f"the source multipliers did not converge in {MAX_STEPS} steps")


def round_copies(size: np.ndarray, n: np.ndarray, rate: np.ndarray, target: float, max_copies: int) -> np.ndarray:
    """Whole copies for each size of a source whose words come near the target.

    Copies follow the running sum of the rates, from large sizes to small;
    then single copies are added or removed while that narrows the gap.
    """
    order = np.argsort(-size, kind="stable")
    run = np.cumsum(n[order] * rate[order])
    copies = np.empty(len(n), np.int64)
    copies[order] = np.diff(np.floor(run + 0.5), prepend=0.0).astype(np.int64)
    copies = np.clip(copies, 0, max_copies * n)
    gap = target - float(copies @ size)
    while True:
        usable = (copies < max_copies * n if gap > 0 else copies > 0) & (size > 0)
        left = np.where(usable, np.abs(abs(gap) - size), np.inf)
        best = int(np.argmin(left)) if len(left) else -1
        if best < 0 or left[best] >= abs(gap):
            return copies
        step = 1 if gap > 0 else -1
        copies[best] += step
        gap -= step * float(size[best])


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    max_copies: int = MAX_COPIES,
    source_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns doc_id, key_a, key_b, size (words), source, source_size, target,
    copies and taken (copies times size). Null texts have no words and, like
    other documents without words, stay as one copy. Documents without a
    source form the last source. Which of several documents of one size get a
    further copy is decided by a hash of the id, so reruns agree.
    """
    rows = settle(
        docs.select(
            F.col(f"`{id_col}`").alias("doc_id"), *row_keys(id_col, text_col),
            F.col(f"`{source_col}`").cast("string").alias("source"), n_words_of(F.col(f"`{text_col}`")).alias("size"),
        ),
        "sizes",
    )
    targets = source_targets(rows, weights, share, max_copies)
    cells = rows.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")).withColumnRenamed("source", "of")
    cells = settle(
        cells.join(targets, F.col("of").eqNullSafe(F.col("source"))).select("place", "size", "n", "target"), "size-cells"
    )
    rates = solve_rates(cells, targets, max_copies)
    rate = F.least(F.exp(F.least(F.col("lam") * F.col("size") / F.col("scale"), F.lit(50.0))), F.lit(float(max_copies)))

    def whole(cell: pd.DataFrame) -> pd.DataFrame:
        size, n = cell["size"].to_numpy(), cell["n"].to_numpy()
        copies = round_copies(size, n, cell["rate"].to_numpy(), float(cell["target"].iloc[0]), max_copies)
        return pd.DataFrame({"place": cell["place"], "size": size, "n": n, "cell_copies": np.where(size > 0, copies, n)})

    # One row for each size that occurs: a group is bounded by the length of texts, not by the corpus.
    rated = cells.join(rates, "place", "left").select(
        "place", "size", "n", "target", F.coalesce(rate, F.when(F.col("target") > 0, float(max_copies)).otherwise(0.0)).alias("rate")
    )
    copies = settle(
        rated.groupBy("place").applyInPandas(whole, "place bigint, size bigint, n bigint, cell_copies bigint"), "cell-copies"
    )
    order = F.xxhash64(F.col("doc_id").isNull(), "doc_id").alias("order")
    placed = rows.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select("*", order)
    placed = running_before(placed, ["place", "size"], ["order", "key_a", "key_b"], out="rank")
    each = F.floor(F.col("cell_copies") / F.col("n"))
    more = F.col("rank") < F.col("cell_copies") - each * F.col("n")
    return placed.join(copies, ["place", "size"]).select(
        "doc_id", "key_a", "key_b", "size", "source", F.col("source_size").cast("long").alias("source_size"), "target",
        (each + more.cast("long")).alias("copies"), ((each + more.cast("long")) * F.col("size")).alias("taken"),
    )


def mix(docs: DataFrame, copy_col: str | None = None, **options) -> DataFrame:
    """The mixed corpus: each document as often as ``plan_mix`` takes it, with all its columns.

    ``copy_col`` names a further column that numbers the copies of a document.
    """
    plan = plan_mix(docs, **options).groupBy("key_a", "key_b").agg(F.sum("copies").alias("copies"))
    names = {k: v for k, v in options.items() if k in ("id_col", "text_col")}
    return take_rows(docs, plan, copy_col=copy_col, **names)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, with the target of its source."""
    return plan_mix(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )
