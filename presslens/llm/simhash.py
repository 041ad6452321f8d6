"""Near-duplicates by SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints within r bits of each other share a value that is within
half of r bits of both. So every distinct fingerprint emits all values in a
ball of half the radius, and fingerprints that meet on a value are linked.
Fingerprints on one value number at most the size of a ball, whatever the
data; each links to the smallest of them, which keeps every connection
without listing all pairs.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presslens.llm.common import read_table, row_keys, settle, take_rows
from presslens.llm.components import connected

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Hashes whose bits are counted at once, which bounds memory for long texts.
BLOCK = 65536


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text over its word shingles, repeats included.

    A bit is set if over half of the shingle hashes have it. A text with fewer
    words than a shingle is one shingle; without words the result is zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    count = len(words) - n + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, BLOCK):
        bits = np.unpackbits(hashes[at : at + BLOCK].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, key_a, key_b and the fingerprint of each document as a signed long."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t.as_py(), shingle_words) for t in texts), pa.int64())

    return docs.select(
        F.col(f"`{id_col}`").alias("doc_id"), *row_keys(id_col, text_col), simhash(f"`{text_col}`").alias("print")
    )


def _ball(radius: int) -> list[int]:
    masks = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(64), n)]
    return [m - 2**64 if m >= 2**63 else m for m in masks]


def near_prints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints of column ``print``.

    Every link is within ``max_bits`` bits, and any two fingerprints that
    close are connected by links, so components equal those of all pairs.
    """
    inner, outer = max_bits // 2, (max_bits + 1) // 2
    masks = F.array(*[F.lit(m).cast("bigint") for m in _ball(outer)])
    balls = prints.select("print", F.explode(masks).alias("mask")).select(
        F.col("print").bitwiseXOR(F.col("mask")).alias("value"), "print"
    )
    distance = F.bit_count(F.col("value").bitwiseXOR(F.col("print")))
    hub = F.min(F.when(distance <= inner, F.col("print"))).over(Window.partitionBy("value"))
    met = balls.withColumn("hub", hub).where("hub != print").select(F.col("hub").alias("a"), F.col("print").alias("b"))
    return met.distinct().where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document with its group of near-duplicates.

    Returns doc_id, key_a, key_b, print, component (a fingerprint that names
    the group) and component_id (the smallest id in it, null if all are null).
    Null, empty and blank texts share the fingerprint zero and are linked like
    any other. Repeated rows are in one group.
    """
    rows = settle(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    prints = settle(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected(near_prints(prints, max_bits)).withColumnsRenamed({"node": "print", "root": "component"})
    members = prints.join(roots, "print", "left").withColumn("component", F.coalesce("component", "print"))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = settle(members.join(smallest, "component").select("print", "component", "component_id"), "near-groups")
    return rows.join(groups, "print")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One document of each group, that with the smallest id, with all its columns."""
    groups = near_duplicate_groups(docs, shingle_words, max_bits, id_col, text_col)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key_a", "key_b")).alias("first")
    kept = groups.groupBy("component").agg(first).select("first.key_a", "first.key_b", F.lit(1).alias("copies"))
    return take_rows(docs, kept, id_col, text_col)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )
