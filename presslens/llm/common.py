"""Shared pieces of the corpus operators: words, row keys and written tables.

Words are runs of characters other than the six ASCII white-space characters.
Operators take the names of the columns they read and build their own frames
from them, so further columns of the input, whatever their names, are safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presslens.session import settle

__all__ = ["frequent_items", "n_words_of", "read_table", "row_keys", "settle", "take_rows", "words_of"]

SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"
# Sketches of frequent values that one task merges.
FAN_IN = 64


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def words_of(text: Column) -> Column:
    """The words of a text as an array; none for null, empty or blank texts."""
    body = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE_CHARS))
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, SPACE))


def n_words_of(text: Column) -> Column:
    body = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE_CHARS))
    return F.when(body == "", 0).otherwise(F.size(F.split(body, SPACE))).cast("long")


def row_keys(id_col: str, text_col: str) -> list[Column]:
    """A 128-bit key of (id, text), never null, for joins back to the rows."""
    i, t = F.col(f"`{id_col}`"), F.col(f"`{text_col}`")
    return [
        F.xxhash64(i.isNull(), i, t.isNull(), t).alias("key_a"),
        F.xxhash64(t.isNull(), t, i.isNull(), i).alias("key_b"),
    ]


def take_rows(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", text_col: str = "text", copy_col: str | None = None) -> DataFrame:
    """The rows of ``docs`` that ``plan`` names, each repeated ``copies`` times.

    ``plan`` has one row (key_a, key_b, copies) for each distinct (id, text).
    Rows of ``docs`` equal in both count as one row. All columns are kept,
    and ``copy_col`` names a further one that numbers the copies from 1.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *row_keys(id_col, text_col))
    same = Window.partitionBy("key_a", "key_b").orderBy("key_a")
    taken = (
        rows.join(plan.where("copies > 0"), ["key_a", "key_b"])
        .withColumn("nth", F.row_number().over(same))
        .where("nth = 1")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    )
    return taken.select("row.*", *[F.col("copy").alias(copy_col)] if copy_col else [])


def frequent_items(values: DataFrame, n: int, tracked: int) -> DataFrame:
    """The ``n`` most frequent values of a one-column frame, as (item, count), by a sketch of ``tracked`` counters.

    Each task makes one sketch; sketches are merged in groups of at most
    ``FAN_IN``, then in groups of groups, so no task reads one of every task.
    Nulls do not count.
    """
    (column,) = values.columns
    part = F.spark_partition_id()
    sketches = values.where(F.col(f"`{column}`").isNotNull()).withColumn("part", part).groupBy("part").agg(
        F.expr(f"approx_top_k_accumulate(`{column}`, {tracked})").alias("sketch")
    )
    for _ in range(3):
        sketches = sketches.groupBy(F.floor(F.col("part") / FAN_IN).alias("part")).agg(
            F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch")
        )
    found = sketches.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"))
    return found.select(F.explode(F.expr(f"approx_top_k_estimate(sketch, {n})")).alias("found")).select("found.*")
