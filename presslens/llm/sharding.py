"""Sharding by weighted rendezvous hashing.

Each shard scores every record by a hash of (record key, shard); the record
goes to the shard with the highest score. Scores do not depend on other
shards, so a new shard only takes records into itself and a removed one only
gives up its own. With weights w the score -w / ln(u) gives each shard its
share w / sum(w).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens.llm.common import read_table
from presslens.operators.ordering import running_before

N_SHARDS = 16


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 .. len(weights) - 1) of a record key. Null keys share one shard."""

    def score(shard: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key.isNull(), key, F.lit(shard)), 11)
        u = (bits + F.lit(0.5)) / F.lit(float(2**53))
        return F.struct((-F.lit(float(weight)) / F.ln(u)).alias("score"), F.lit(shard).alias("shard"))

    scored = [score(i, w) for i, w in enumerate(weights)]
    return (F.greatest(*scored) if len(scored) > 1 else scored[0])["shard"]


def assign_shards(
    docs: DataFrame, weights: Sequence[float], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Shard and slot of every document.

    Returns doc_id, size (UTF-8 bytes of the text plus one), text_crc32,
    shard, slot and grown_shard. Slots count from 0 without gaps inside a
    shard, in the order of a hash of the id, so a shard is also shuffled.
    ``grown_shard`` is the shard after one more of mean weight joins. Null
    texts have no bytes; rows with the same id go to the same shard.
    """
    key, text = F.col(f"`{id_col}`"), F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    grown = [*weights, sum(weights) / len(weights)]
    rows = docs.select(
        key.alias("doc_id"),
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(key, weights).alias("shard"),
        shard_of(key, grown).alias("grown_shard"),
        F.xxhash64(key.isNull(), key).alias("order"),
    )
    return running_before(rows, ["shard"], ["order", "doc_id", "text_crc32"], out="slot").drop("order")


def write_shards(docs: DataFrame, path: str, weights: Sequence[float], id_col: str = "doc_id") -> None:
    """Write the documents as one folder ``shard=N`` per shard under ``path``.

    The files of a shard come from several tasks, so no task holds a whole
    shard. An existing ``path`` is an error.
    """
    spread = F.xxhash64(F.rand(7)) % 8
    placed = docs.withColumn("shard", shard_of(F.col(f"`{id_col}`"), weights))
    placed.repartition(8 * len(weights), "shard", spread).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen equal shards over all documents, by the law that the id decides."""
    return assign_shards(read_table(spark, data_dir, "documents"), [1.0] * N_SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
