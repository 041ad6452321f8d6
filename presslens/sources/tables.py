"""Readers for the article corpus tables.

Each table is a Parquet folder or file under a data directory. Readers apply
the declared schema; column pruning and filter pushdown reach the scan
because every later step is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens import schema
from presslens.session import checkpoint

# Ids of 8 bytes that are broadcast to tell repeated deliveries apart.
MAX_BROADCAST_IDS = 5_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the corpus with its declared schema."""
    reader = spark.read
    declared = schema.TABLE_SCHEMAS.get(name)
    if declared is not None:
        reader = reader.schema(declared)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article rows as delivered, repeated deliveries included."""
    return read_table(spark, data_dir, "articles")


def distinct_articles(df: DataFrame) -> DataFrame:
    """One row per delivery id.

    Rows that share an idx are copies of one delivery, so keeping any one of
    them is exact. The shuffle on idx also leaves the rows hash-partitioned by
    idx, which later per-document steps reuse without another exchange.
    """
    return df.dropDuplicates(["idx"])


def distinct_texts(df: DataFrame) -> DataFrame:
    """One row per delivery id for rows that carry whole texts.

    Few articles are delivered more than once. Their ids are found first, and
    only their rows are shuffled. If the ids are too many to broadcast, all
    rows are shuffled.
    """
    repeated = checkpoint(df.groupBy("idx").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("idx"))
    if repeated.count() > MAX_BROADCAST_IDS:
        return distinct_articles(df)
    ids = F.broadcast(repeated)
    return df.join(ids, "idx", "left_anti").unionByName(distinct_articles(df.join(ids, "idx", "left_semi")))


def unique_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_articles(articles(spark, data_dir))


def revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "article_revisions")


def outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "outlets")


def stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stopwords")


def label_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "label_sets")


def label_set(spark: SparkSession, data_dir: str, set_name: str) -> DataFrame:
    """Outlets of one named label set: (publication, position)."""
    return (
        label_sets(spark, data_dir)
        .where(F.col("set_name") == set_name)
        .groupBy("publication")
        .agg(F.min("position").alias("position"))
    )
