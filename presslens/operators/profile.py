"""Profiling and data quality of the raw article table.

Wide statistics are computed in one aggregate over all columns and then
unpivoted to a long table, so a profile costs one scan. Duplicate rows are
found by grouping on a SHA-256 fingerprint of the whole row instead of the row
itself, so the shuffle carries 32 bytes per row rather than the bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from presslens.operators.ordering import exact_quantiles, running_before
from presslens.sources.tables import distinct_articles

NUMERIC_COLUMNS = ["idx", "article_idx", "year", "month", "day"]
STRING_COLUMNS = ["date", "author", "title", "article", "url", "section", "publication"]
CATEGORICAL_COLUMNS = ["date", "author", "section", "publication"]
NULLABLE_COLUMNS = ["author", "article", "url", "section", "publication"]
CO_NULL_COLUMNS = ["url", "publication", "author", "article"]


def _long(values: dict[str, F.Column], value_name: str, key_name: str = "column_name") -> F.Column:
    """An array of (column_name, value) structs to explode into a long table."""
    return F.explode(
        F.array(*[F.struct(F.lit(k).alias(key_name), v.alias(value_name)) for k, v in values.items()])
    )


def table_info(articles: DataFrame) -> DataFrame:
    """(column_name, position, spark_type, n_rows, n_non_null) per column."""
    fields = articles.schema.fields
    agg = articles.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(f.name).alias(f"_nn_{i}") for i, f in enumerate(fields)]
    )
    info = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(i + 1).alias("position"),
                    F.lit(f.dataType.simpleString()).alias("spark_type"),
                    F.col(f"_nn_{i}").alias("n_non_null"),
                )
                for i, f in enumerate(fields)
            ]
        )
    )
    return agg.select(F.col("_rows").alias("n_rows"), info.alias("c")).select(
        "c.column_name", "c.position", "c.spark_type", "n_rows", "c.n_non_null"
    )


def missing_per_column(articles: DataFrame) -> DataFrame:
    """(column_name, n_missing, pct_missing) for columns with at least one null."""
    info = table_info(articles)
    n_missing = F.col("n_rows") - F.col("n_non_null")
    return (
        info.where(n_missing > 0)
        .select(
            "column_name",
            n_missing.alias("n_missing"),
            F.round(F.lit(100.0) * n_missing / F.col("n_rows"), 2).alias("pct_missing"),
        )
    )


def null_patterns(articles: DataFrame) -> DataFrame:
    """Row count per combination of null flags over the nullable columns."""
    flags = [F.col(c).isNull().alias(f"{c}_null") for c in NULLABLE_COLUMNS]
    return articles.select(*flags).groupBy(*[f"{c}_null" for c in NULLABLE_COLUMNS]).agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def nullity_matrix(articles: DataFrame, n_bands: int = 100) -> DataFrame:
    """Share of present values per column in consecutive row bands ordered by idx."""
    columns = articles.columns
    flags = distinct_articles(
        articles.select("idx", *[F.col(c).isNotNull().cast("int").alias(f"_p_{c}") for c in columns if c != "idx"])
    ).withColumn("_p_idx", F.lit(1))
    ranked = running_before(flags, [], ["idx"], out="_r")
    n_rows = ranked.count()
    band = F.floor(F.lit(n_bands) * F.col("_r") / F.lit(max(n_rows, 1))).cast("int")
    by_band = ranked.withColumn("band", band).groupBy("band").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.avg(f"_p_{c}").alias(f"_s_{c}") for c in columns]
    )
    return by_band.select(
        "band", "n_rows", _long({c: F.col(f"_s_{c}") for c in columns}, "present_share").alias("c")
    ).select("band", "c.column_name", "n_rows", "c.present_share")


def null_cooccurrence(articles: DataFrame) -> DataFrame:
    """Nulls of url, publication, author and article among rows missing url or publication."""
    rows = distinct_articles(
        articles.select("idx", *[F.col(c).isNull().alias(c) for c in CO_NULL_COLUMNS])
    ).where(F.col("url") | F.col("publication"))
    agg = rows.agg(F.count(F.lit(1)).alias("n_selected"), *[F.count_if(c).alias(f"_n_{c}") for c in CO_NULL_COLUMNS])
    return agg.select(
        "n_selected", _long({c: F.col(f"_n_{c}") for c in CO_NULL_COLUMNS}, "n_null").alias("c")
    ).select("c.column_name", "n_selected", F.col("c.n_null").cast("bigint").alias("n_null"))


def _distinct(df: DataFrame, column: str) -> F.Column:
    """Number of different values of a column; strings are told apart by their SHA-256, so no text is shuffled."""
    value = F.col(column)
    return F.countDistinct(F.unhex(F.sha2(value, 256)) if isinstance(df.schema[column].dataType, T.StringType) else value)


def distinct_count(articles: DataFrame) -> DataFrame:
    """(column_name, n_distinct) of non-null values for every column."""
    columns = articles.columns
    agg = articles.agg(*[_distinct(articles, c).alias(f"_d_{c}") for c in columns])
    return agg.select(_long({c: F.col(f"_d_{c}") for c in columns}, "n_distinct").alias("c")).select(
        "c.column_name", "c.n_distinct"
    )


def profile_numeric(articles: DataFrame, columns: list[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Count, missing, distinct, extremes, mean, sample stddev and exact quartiles per column."""
    agg = articles.agg(
        *[
            F.struct(
                F.count(c).alias("n"),
                F.count_if(F.col(c).isNull()).cast("bigint").alias("n_missing"),
                F.countDistinct(c).alias("n_distinct"),
                F.min(c).cast("double").alias("min"),
                F.max(c).cast("double").alias("max"),
                F.avg(c).alias("mean"),
                F.stddev_samp(c).alias("stddev"),
            ).alias(f"_s_{c}")
            for c in columns
        ]
    )
    stats = agg.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_s_{c}").alias("s")) for c in columns])).alias("x")).select(
        "x.column_name", "x.s.*"
    )
    long_values = articles.select(_long({c: F.col(c).cast("double") for c in columns}, "value").alias("c")).select(
        "c.column_name", "c.value"
    )
    q = exact_quantiles(long_values, ["column_name"], "value", [0.25, 0.5, 0.75])
    wide = q.groupBy("column_name").agg(
        *[F.max(F.when(F.col("p") == p, F.col("value"))).alias(name) for p, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]]
    )
    return stats.join(wide, "column_name", "left").select(
        "column_name", "n", "n_missing", "n_distinct", "min", "max", "mean", "stddev", "p25", "p50", "p75"
    )


def profile_string(articles: DataFrame, columns: list[str] = STRING_COLUMNS) -> DataFrame:
    """Count, missing, empty, distinct and code-point length statistics per text column."""
    agg = articles.agg(
        *[
            F.struct(
                F.count(c).alias("n"),
                F.count_if(F.col(c).isNull()).cast("bigint").alias("n_missing"),
                F.count_if(F.col(c) == "").cast("bigint").alias("n_empty"),
                _distinct(articles, c).alias("n_distinct"),
                F.min(F.length(c)).alias("min_length"),
                F.max(F.length(c)).alias("max_length"),
                F.avg(F.length(c)).alias("mean_length"),
            ).alias(f"_s_{c}")
            for c in columns
        ]
    )
    return agg.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_s_{c}").alias("s")) for c in columns])).alias("x")
    ).select("x.column_name", "x.s.*")


def profile_top_values(articles: DataFrame, columns: list[str] = CATEGORICAL_COLUMNS, n: int = 10) -> DataFrame:
    """(column_name, rank, value, n): the n most frequent values of each column."""
    values = articles.select(_long({c: F.col(c) for c in columns}, "value").alias("c")).select(
        "c.column_name", "c.value"
    ).where(F.col("value").isNotNull())
    counts = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    rank = F.row_number().over(Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("value")))
    return counts.withColumn("rank", rank).where(F.col("rank") <= n).select("column_name", "rank", "value", "n")


def profile_correlation(articles: DataFrame, columns: list[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Pearson correlation of every pair of numeric columns (column_a < column_b)."""
    pairs = [(a, b) for a in sorted(columns) for b in sorted(columns) if a < b]
    agg = articles.agg(*[F.corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"_c_{a}_{b}") for a, b in pairs])
    cells = F.explode(
        F.array(*[F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.col(f"_c_{a}_{b}").alias("pearson")) for a, b in pairs])
    )
    out = agg.select(cells.alias("c")).select("c.column_a", "c.column_b", "c.pearson")
    return out.withColumn("pearson", F.when(F.isnan("pearson"), F.lit(None).cast(T.DoubleType())).otherwise(F.col("pearson")))


def row_fingerprint(df: DataFrame) -> F.Column:
    """SHA-256 of a whole row, telling null apart from empty strings and times apart by the microsecond."""
    options = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns]), options), 256))


def profile_duplicates(articles: DataFrame) -> DataFrame:
    """(idx, n_copies) for each group of rows equal in every column with two or more members."""
    keyed = articles.select("idx", row_fingerprint(articles).alias("_fp"))
    return (
        keyed.groupBy("idx", "_fp")
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") > 1)
        .select("idx", "n_copies")
    )


def sections_per_source(articles: DataFrame) -> DataFrame:
    """Distinct (publication, section) pairs, both non-null, values as stored."""
    return (
        articles.where(F.col("publication").isNotNull() & F.col("section").isNotNull())
        .select("publication", "section")
        .distinct()
    )


def sample_excerpts(articles: DataFrame, publication: str, n: int = 3, length: int = 250) -> DataFrame:
    """The n lowest-idx non-null bodies of one outlet, cut to ``length`` code points."""
    rows = distinct_articles(
        articles.where((F.col("publication") == F.lit(publication)) & F.col("article").isNotNull()).select(
            "idx", F.substring("article", 1, length).alias("excerpt")
        )
    )
    first = rows.orderBy("idx").limit(n)
    return first.select(
        F.row_number().over(Window.orderBy("idx")).alias("rank"),
        "idx",
        "excerpt",
    )
