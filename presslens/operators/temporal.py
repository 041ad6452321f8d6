"""Publication dates: parse failures, monthly counts, coverage windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslens.functions.dates import month_end, month_start, parse_published_at
from presslens.session import bounded_broadcast
from presslens.sources.tables import distinct_articles


def dated_articles(articles: DataFrame, *extra: str) -> DataFrame:
    """(idx, publication, published_at, extra...) over distinct idx."""
    rows = distinct_articles(articles.select("idx", "publication", "date", *extra))
    return rows.withColumn("published_at", parse_published_at("date")).drop("date")


def date_parse_failures(articles: DataFrame) -> DataFrame:
    """(publication, n_rows, n_failed); a null publication forms its own row."""
    rows = distinct_articles(articles.select("idx", "publication", "date"))
    failed = F.col("date").isNotNull() & parse_published_at("date").isNull()
    return rows.groupBy("publication").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(failed).cast("bigint").alias("n_failed")
    )


def monthly_counts_long(articles: DataFrame) -> DataFrame:
    """(publication, month_end, n_articles) for pairs that occur."""
    rows = dated_articles(articles).where(F.col("publication").isNotNull() & F.col("published_at").isNotNull())
    return rows.groupBy("publication", month_end("published_at").alias("month_end")).agg(
        F.count(F.lit(1)).alias("n_articles")
    )


def monthly_counts_grid(rows: DataFrame, outlets: list[str]) -> DataFrame:
    """(year_month, publication, n_articles) for every month with a row of any listed
    outlet and every listed outlet, zero-filled. ``rows`` holds (publication, published_at)."""
    dated = rows.where(F.col("published_at").isNotNull() & F.col("publication").isin(outlets))
    counts = dated.groupBy(month_start("published_at").alias("year_month"), "publication").agg(
        F.count(F.lit(1)).alias("n_articles")
    )
    months = counts.select("year_month").distinct()
    grid = months.withColumn("publication", F.explode(F.array(*[F.lit(p) for p in outlets])))
    return grid.join(counts, ["year_month", "publication"], "left").select(
        "year_month", "publication", F.coalesce("n_articles", F.lit(0)).cast("bigint").alias("n_articles")
    )


def monthly_counts_pivot(articles: DataFrame, panel: list[tuple[str, str]]) -> DataFrame:
    """One row per month, one zero-filled count column per (publication, column name) of the panel."""
    rows = dated_articles(articles)
    grid = monthly_counts_grid(rows, [p for p, _ in panel])
    names = dict(panel)
    labelled = grid.withColumn(
        "_col", F.coalesce(*[F.when(F.col("publication") == p, F.lit(c)) for p, c in names.items()])
    )
    wide = labelled.groupBy("year_month").pivot("_col", [c for _, c in panel]).agg(F.sum("n_articles"))
    return wide.select("year_month", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for _, c in panel])


def coverage_per_source(articles: DataFrame) -> DataFrame:
    """(publication, first_at, last_at, n_articles) over parseable dates."""
    rows = dated_articles(articles).where(F.col("publication").isNotNull() & F.col("published_at").isNotNull())
    return rows.groupBy("publication").agg(
        F.min("published_at").alias("first_at"),
        F.max("published_at").alias("last_at"),
        F.count(F.lit(1)).alias("n_articles"),
    )


def date_range(articles: DataFrame) -> DataFrame:
    """One row: min_at, max_at, n_parsed, n_failed over distinct idx."""
    rows = dated_articles(articles)
    return rows.agg(
        F.min("published_at").alias("min_at"),
        F.max("published_at").alias("max_at"),
        F.count("published_at").alias("n_parsed"),
        F.count_if(F.col("published_at").isNull()).cast("bigint").alias("n_failed"),
    )


def common_window(articles: DataFrame, label_sets: DataFrame) -> DataFrame:
    """Latest first article to earliest last article, for all outlets and per label set."""
    coverage = coverage_per_source(articles)
    listed = label_sets.select(F.col("set_name").alias("scope"), "publication").distinct()
    scoped = coverage.join(bounded_broadcast(listed), "publication", "inner").unionByName(
        coverage.withColumn("scope", F.lit("all"))
    )
    agg = scoped.groupBy("scope").agg(
        F.max("first_at").alias("window_start"),
        F.min("last_at").alias("window_end"),
        F.count(F.lit(1)).cast("int").alias("n_outlets"),
    )
    return agg.select(
        "scope", "window_start", "window_end", (F.col("window_start") > F.col("window_end")).alias("is_empty"), "n_outlets"
    )
