"""Distributions of column values: equal-width histograms and kinds of characters."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 50
# Texts decoded at once, which bounds the memory for their code points.
BLOCK_ROWS = 256


def histograms(df: DataFrame, columns: dict[str, Column], bins: int = BINS) -> DataFrame:
    """(column_name, bin, lower, upper, n) of whole-number columns, empty bins included.

    Bins divide the range from the smallest to the largest value evenly, and the
    largest value belongs to the last. A constant column has one bin, a column
    without values none. One scan finds the ranges, a second counts.
    """
    spark = df.sparkSession
    ranges = df.agg(*[F.struct(F.min(v).alias("lo"), F.max(v).alias("hi")).alias(c) for c, v in columns.items()]).first()
    grid, places = [], []
    for c, v in columns.items():
        lo, hi = ranges[c]
        if lo is None:
            continue
        width = hi - lo
        grid += [(c, i, lo + i * width / bins, lo + (i + 1) * width / bins) for i in range(bins if width else 1)]
        # 64 bits are exact unless the range is huge.
        kind = "long" if bins * width < 2**63 and abs(lo) < 2**62 else "decimal(38,0)"
        low, span, parts = (F.lit(str(x)).cast(kind) for x in (lo, width, bins))
        at = F.least(F.call_function("div", (v.cast(kind) - low) * parts, span), F.lit(bins - 1)) if width else F.lit(0)
        places.append(F.when(v.isNotNull(), F.struct(F.lit(c).alias("column_name"), at.cast("int").alias("bin"))))
    declared = "column_name string, bin int, lower double, upper double"
    if not grid:
        return spark.createDataFrame([], f"{declared}, n bigint")
    counts = df.select(F.inline(F.array_compact(F.array(*places)))).groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("n"))
    return spark.createDataFrame(grid, declared).join(F.broadcast(counts), ["column_name", "bin"], "left").fillna(0, ["n"])


def character_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, code_point, n) of the characters in all non-null texts.

    Each task counts code points with numpy and emits one row for each that it
    met in a batch, so no character is shuffled on its own.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for c in columns:
                total = np.zeros(0x110000, np.int64)
                for at in range(0, batch.num_rows, BLOCK_ROWS):
                    text = "".join(t for t in batch.column(c).slice(at, BLOCK_ROWS).to_pylist() if t)
                    total += np.bincount(np.frombuffer(text.encode("utf-32-le"), np.uint32), minlength=0x110000)
                found = np.flatnonzero(total)
                yield pa.RecordBatch.from_pydict(
                    {"column_name": pa.array([c] * len(found), pa.string()), "code_point": pa.array(found, pa.int32()), "n": total[found]}
                )

    found = df.select(*columns).mapInArrow(count, "column_name string, code_point int, n bigint")
    return found.groupBy("column_name", "code_point").agg(F.sum("n").alias("n"))


def character_categories(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, category, n, n_distinct): characters by Unicode general category, such as Lu, Nd or Cc."""

    @F.arrow_udf("string")
    def category(points: pa.Array) -> pa.Array:
        return pa.array([unicodedata.category(chr(p)) for p in points.to_pylist()], pa.string())

    counts = character_counts(df, columns).withColumn("category", category("code_point"))
    return counts.groupBy("column_name", "category").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_distinct"))
