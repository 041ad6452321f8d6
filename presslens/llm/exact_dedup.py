"""Exact deduplication that keeps very large groups of copies out of the shuffle.

A Misra-Gries sketch finds the digests that many rows share. Their winners are
computed exactly with map-side partial aggregates and broadcast, so the copies
of a huge group are resolved where they lie. Only the remaining digests, whose
groups are small by the guarantee of the sketch, are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presslens.llm.common import SPACE, frequent_items, read_table, row_keys, settle, take_rows

# Frequent digests whose winners are broadcast: a fixed bound on the broadcast table.
MAX_HEAVY = 1000
# Counters of the sketch; a digest outside it has under a few N / SKETCH_ITEMS rows.
SKETCH_ITEMS = 65536

EXACT_DUPLICATES_SQL = r"""
WITH d AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = min(doc_id) OVER g AS kept, text_sha256
FROM d WINDOW g AS (PARTITION BY text_sha256)
"""


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with each run of white space turned into one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " "), 256)


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its group of equal texts and whether it stays.

    Returns doc_id, key_a, key_b, text_sha256, keep_id, group_size, kept. Of
    each group exactly one row stays: the one with the smallest id. Null ids
    come last, and between rows with the same id one is chosen. An empty table
    gives an empty result.
    """
    rows = settle(
        docs.select(
            F.col(f"`{id_col}`").alias("doc_id"),
            *row_keys(id_col, text_col),
            text_digest(F.col(f"`{text_col}`")).alias("text_sha256"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "digests",
    )
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    frequent = frequent_items(rows.select("text_sha256"), MAX_HEAVY, SKETCH_ITEMS).select(F.col("item").alias("text_sha256"))
    winners = settle(
        rows.join(F.broadcast(frequent), "text_sha256")
        .groupBy("text_sha256")
        .agg(F.min(first).alias("first"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1"),
        "frequent-digests",
    )
    heavy = rows.join(F.broadcast(winners), "text_sha256")
    group = Window.partitionBy("text_sha256")
    light = (
        rows.join(F.broadcast(winners.select("text_sha256")), "text_sha256", "left_anti")
        .withColumn("first", F.min(first).over(group))
        .withColumn("group_size", F.count(F.lit(1)).over(group))
    )
    return heavy.unionByName(light).select(
        "doc_id",
        "key_a",
        "key_b",
        "text_sha256",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without further copies of a text, with all their columns."""
    kept = duplicate_groups(docs, id_col, text_col).where("kept")
    return take_rows(docs, kept.select("key_a", "key_b", F.lit(1).alias("copies")), id_col, text_col)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document, and which one of each stays."""
    return duplicate_groups(read_table(spark, data_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )
