"""Class sizes, shares, top-k outlets, filters and relabelling.

Operators take the raw article rows (repeated deliveries included), project
only the columns they need and then keep one row per idx, so the dedup shuffle
carries narrow rows. Small dimension tables (label sets, outlets) are joined
through a size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presslens.functions.dates import parse_published_at
from presslens.session import bounded_broadcast
from presslens.sources.tables import distinct_articles, distinct_texts


def articles_per_source(articles: DataFrame) -> DataFrame:
    """(publication, n_articles): distinct idx per non-null outlet."""
    return (
        articles.where(F.col("publication").isNotNull())
        .groupBy("publication")
        .agg(F.countDistinct("idx").alias("n_articles"))
    )


def class_proportions(articles: DataFrame) -> DataFrame:
    """(publication, n_articles, share) with shares summing to 1."""
    counts = articles_per_source(articles)
    total = F.sum("n_articles").over(Window.partitionBy())
    return counts.withColumn("share", F.col("n_articles") / total)


def nonnull_articles_per_source(articles: DataFrame) -> DataFrame:
    """(publication, n_with_body, n_articles) over distinct idx."""
    rows = distinct_articles(
        articles.where(F.col("publication").isNotNull()).select(
            "idx", "publication", F.col("article").isNotNull().alias("has_body")
        )
    )
    return rows.groupBy("publication").agg(
        F.count_if("has_body").alias("n_with_body"),
        F.count(F.lit(1)).alias("n_articles"),
    )


def top_sources(articles: DataFrame, k: int = 5) -> DataFrame:
    """(rank, publication, n_articles) of the k largest outlets, ties by name."""
    top = articles_per_source(articles).orderBy(F.desc("n_articles"), F.asc("publication")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n_articles"), F.asc("publication")))
    return top.select(rank.alias("rank"), "publication", "n_articles")


def filter_top_sources(articles: DataFrame, k: int = 5) -> DataFrame:
    """(idx, publication) of the articles of the k largest outlets."""
    top = F.broadcast(top_sources(articles, k).select("publication"))
    rows = distinct_articles(articles.select("idx", "publication"))
    return rows.join(top, "publication", "left_semi").select("idx", "publication")


def in_label_set(rows: DataFrame, label_set: DataFrame) -> DataFrame:
    """Rows whose publication is listed in the label set, with its position."""
    return rows.join(bounded_broadcast(label_set), "publication", "inner")


def filter_source_list(articles: DataFrame, label_set: DataFrame) -> DataFrame:
    """(idx, publication, position) of the articles of a label set."""
    rows = distinct_articles(articles.select("idx", "publication"))
    return in_label_set(rows, label_set).select("idx", "publication", "position")


def filter_one_source(articles: DataFrame, publication: str) -> DataFrame:
    """Every column of one outlet's articles, one row per idx."""
    return distinct_texts(articles.where(F.col("publication") == F.lit(publication)))


def filter_non_null_text(articles: DataFrame, label_set: DataFrame, text_column: str = "article") -> DataFrame:
    """(idx, publication, text) of a label set's articles that carry the text column."""
    rows = articles.where(F.col(text_column).isNotNull()).select("idx", "publication", F.col(text_column).alias("text"))
    return distinct_texts(in_label_set(rows, label_set).select("idx", "publication", "text"))


def relabel_sources(articles: DataFrame, outlets: DataFrame) -> DataFrame:
    """(idx, publication, label): short label of the outlet, else the name itself."""
    labels = bounded_broadcast(outlets.select("publication", "short_label").dropDuplicates(["publication"]))
    rows = distinct_articles(articles.select("idx", "publication"))
    return rows.join(labels, "publication", "left").select(
        "idx",
        "publication",
        F.when(F.col("publication").isNull(), F.lit(None).cast("string"))
        .otherwise(F.coalesce("short_label", "publication"))
        .alias("label"),
    )


def relabel_known_sources(articles: DataFrame, outlets: DataFrame, label_set: DataFrame) -> DataFrame:
    """(idx, publication, label): short label of an outlet of the set, null for every other."""
    listed = outlets.join(label_set.select("publication"), "publication", "left_semi")
    labels = bounded_broadcast(listed.select("publication", F.col("short_label").alias("label")).dropDuplicates(["publication"]))
    rows = distinct_articles(articles.select("idx", "publication"))
    return rows.join(labels, "publication", "left").select("idx", "publication", "label")


def count_in_window(articles: DataFrame, label_set: DataFrame, lo: str, hi: str) -> DataFrame:
    """(publication, n_rows, n_with_body) inside the closed window [lo, hi]."""
    rows = distinct_articles(
        articles.select("idx", "publication", "date", F.col("article").isNotNull().alias("has_body"))
    )
    ts = parse_published_at("date")
    inside = rows.where(ts.between(F.to_timestamp(F.lit(lo)), F.to_timestamp(F.lit(hi))))
    counts = inside.groupBy("publication").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("has_body").alias("n_with_body")
    )
    return label_set.select("publication").join(counts, "publication", "left").select(
        "publication",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_with_body", F.lit(0)).cast("bigint").alias("n_with_body"),
    )


def class_imbalance(articles: DataFrame, label_sets: DataFrame) -> DataFrame:
    """Per label set: class count, largest and smallest class, ratio, first outlet's share."""
    bodies = distinct_articles(
        articles.where(F.col("article").isNotNull() & F.col("publication").isNotNull()).select(
            "idx", "publication"
        )
    )
    sizes = bodies.groupBy("publication").agg(F.count(F.lit(1)).alias("n"))
    listed = label_sets.groupBy("set_name", "publication").agg(F.min("position").alias("position"))
    sized = listed.join(sizes, "publication", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    agg = sized.groupBy("set_name").agg(
        F.count(F.lit(1)).cast("int").alias("n_classes"),
        F.max("n").alias("max_n"),
        F.min("n").alias("min_n"),
        F.sum("n").alias("_sum"),
        F.min_by("n", "position").alias("_first"),
    )
    return agg.select(
        "set_name",
        "n_classes",
        F.col("max_n").cast("bigint").alias("max_n"),
        F.col("min_n").cast("bigint").alias("min_n"),
        F.when(F.col("min_n") > 0, F.col("max_n") / F.col("min_n")).alias("ratio"),
        F.when(F.col("_sum") > 0, F.col("_first") / F.col("_sum")).alias("first_share"),
    )
