"""From raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes (spark, docs, sf_dir) and returns the documents it keeps, with
their columns; the last returns token ids. Between stages the documents are
written to the shared folder, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presslens.llm import exact_dedup, mixing, piece_dropout, quality_fm, simhash
from presslens.llm.common import read_table, settle

# Column that numbers the repeats of a document in the mix; named so that no column of the documents is likely to clash.
MIX_COPY = "mix_copy"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality_fm.keep_good(docs, read_table(spark, sf_dir, "labels"), meta_cols=["n_chars"])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights; MIX_COPY numbers the repeats."""
    return mixing.mix(docs, copy_col=MIX_COPY)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, other ones for each copy. The workers still hold what earlier stages left, so they remember fewer words."""
    return piece_dropout.encode(docs, piece_dropout.model_file(), copy_col=MIX_COPY)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the result of the last."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
