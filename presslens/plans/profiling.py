"""Profiling queries over the raw article table, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens import schema
from presslens.operators import dependence, distributions, profile
from presslens.plans.outlets import DEFAULT_OUTLET
from presslens.plans.sql_parts import DISTINCT_ARTICLES
from presslens.sources import tables

_COLUMNS = [f.name for f in schema.ARTICLES.fields]


def _union(template: str, columns: list[str]) -> str:
    return "\nUNION ALL\n".join(template.format(c=c) for c in columns)


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the raw table with declared type, row count and non-null count."""
    return profile.table_info(tables.articles(spark, data_dir))


_TYPES = {
    "idx": "bigint", "article_idx": "bigint", "date": "string", "year": "int", "month": "int", "day": "int",
    "author": "string", "title": "string", "article": "string", "url": "string", "section": "string",
    "publication": "string", "ingested_at": "timestamp",
}
TABLE_INFO_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, '{_TYPES[c]}' AS spark_type, "
    f"count(*) AS n_rows, count({c}) AS n_non_null FROM articles"
    for i, c in enumerate(_COLUMNS)
)


def missing_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percentage of nulls for columns with any null."""
    return profile.missing_per_column(tables.articles(spark, data_dir))


MISSING_PER_COLUMN_SQL = (
    "SELECT * FROM ("
    + _union(
        "SELECT '{c}' AS column_name, count(*) - count({c}) AS n_missing, "
        "round(100.0 * (count(*) - count({c})) / count(*), 2)::DOUBLE AS pct_missing FROM articles",
        _COLUMNS,
    )
    + ") WHERE n_missing > 0"
)


def null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per combination of null flags over the nullable columns."""
    return profile.null_patterns(tables.articles(spark, data_dir))


NULL_PATTERNS_SQL = """
SELECT author IS NULL AS author_null, article IS NULL AS article_null, url IS NULL AS url_null,
       section IS NULL AS section_null, publication IS NULL AS publication_null, count(*) AS n_rows
FROM articles GROUP BY ALL
"""


def nullity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of present values per column in 100 consecutive idx bands."""
    return profile.nullity_matrix(tables.articles(spark, data_dir))


NULLITY_MATRIX_SQL = f"""
WITH a AS ({DISTINCT_ARTICLES}),
     r AS (SELECT *, CAST(floor(100 * (row_number() OVER (ORDER BY idx) - 1) / count(*) OVER ()) AS INTEGER) AS band FROM a)
""" + "\nUNION ALL\n".join(
    f"SELECT band, '{c}' AS column_name, count(*) AS n_rows, avg(CASE WHEN {c} IS NULL THEN 0 ELSE 1 END) AS present_share FROM r GROUP BY band"
    for c in _COLUMNS
)


def null_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls of url, publication, author and article among rows missing url or publication."""
    return profile.null_cooccurrence(tables.articles(spark, data_dir))


NULL_COOCCURRENCE_SQL = f"""
WITH s AS (SELECT * FROM ({DISTINCT_ARTICLES}) WHERE url IS NULL OR publication IS NULL)
""" + _union(
    "SELECT '{c}' AS column_name, (SELECT count(*) FROM s) AS n_selected, count(*) FILTER (WHERE {c} IS NULL) AS n_null FROM s",
    ["url", "publication", "author", "article"],
)


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null values of every column."""
    return profile.distinct_count(tables.articles(spark, data_dir))


DISTINCT_COUNT_SQL = _union("SELECT '{c}' AS column_name, count(DISTINCT {c}) AS n_distinct FROM articles", _COLUMNS)


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, extremes, mean, spread and exact quartiles of each integer column."""
    return profile.profile_numeric(tables.articles(spark, data_dir))


PROFILE_NUMERIC_SQL = _union(
    "SELECT '{c}' AS column_name, count({c}) AS n, count(*) - count({c}) AS n_missing, count(DISTINCT {c}) AS n_distinct, "
    "min({c})::DOUBLE AS min, max({c})::DOUBLE AS max, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    "quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75 FROM articles",
    profile.NUMERIC_COLUMNS,
)


def profile_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, empties, distinct values and code-point lengths of each text column."""
    return profile.profile_string(tables.articles(spark, data_dir))


PROFILE_STRING_SQL = _union(
    "SELECT '{c}' AS column_name, count({c}) AS n, count(*) - count({c}) AS n_missing, "
    "count(*) FILTER (WHERE {c} = '') AS n_empty, count(DISTINCT {c}) AS n_distinct, "
    "CAST(min(length({c})) AS INTEGER) AS min_length, CAST(max(length({c})) AS INTEGER) AS max_length, "
    "avg(length({c})) AS mean_length FROM articles",
    profile.STRING_COLUMNS,
)


def profile_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent values of each categorical column."""
    return profile.profile_top_values(tables.articles(spark, data_dir))


PROFILE_TOP_VALUES_SQL = "SELECT * FROM (" + _union(
    "SELECT '{c}' AS column_name, CAST(row_number() OVER (ORDER BY count(*) DESC, {c}) AS INTEGER) AS rank, "
    "{c} AS value, count(*) AS n FROM articles WHERE {c} IS NOT NULL GROUP BY {c}",
    profile.CATEGORICAL_COLUMNS,
) + ") WHERE rank <= 10"


def profile_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of integer columns."""
    return profile.profile_correlation(tables.articles(spark, data_dir))


PROFILE_CORRELATION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, corr({a}, {b}) AS pearson FROM articles"
    for a in sorted(profile.NUMERIC_COLUMNS)
    for b in sorted(profile.NUMERIC_COLUMNS)
    if a < b
)


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows delivered more than once, equal in every column, with their number of copies."""
    return profile.profile_duplicates(tables.articles(spark, data_dir))


PROFILE_DUPLICATES_SQL = f"""
SELECT idx, count(*) AS n_copies FROM articles GROUP BY {", ".join(_COLUMNS)} HAVING count(*) > 1
"""


def sections_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sections each outlet uses, values as stored."""
    return profile.sections_per_source(tables.articles(spark, data_dir))


SECTIONS_PER_SOURCE_SQL = """
SELECT DISTINCT publication, section FROM articles WHERE publication IS NOT NULL AND section IS NOT NULL
"""


def sample_excerpts(
    spark: SparkSession, data_dir: str, publication: str = DEFAULT_OUTLET, n: int = 3, length: int = 250
) -> DataFrame:
    """The first few non-null bodies of one outlet, truncated, to eyeball raw text."""
    return profile.sample_excerpts(tables.articles(spark, data_dir), publication, n, length)


SAMPLE_EXCERPTS_SQL = f"""
WITH a AS (SELECT DISTINCT idx, article FROM articles WHERE publication = '{DEFAULT_OUTLET}' AND article IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY idx) AS INTEGER) AS rank, idx, substring(article, 1, 250) AS excerpt
FROM a ORDER BY idx LIMIT 3
"""


def profile_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman rank correlation of every pair of integer columns."""
    return dependence.rank_correlation(tables.articles(spark, data_dir), profile.NUMERIC_COLUMNS)


def _mean_rank(c: str) -> str:
    return f"rank() OVER (ORDER BY {c}) + (count(*) OVER (PARTITION BY {c}) - 1) / 2"


PROFILE_RANK_CORRELATION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS spearman "
    f"FROM (SELECT {_mean_rank(a)} AS x, {_mean_rank(b)} AS y FROM articles WHERE {a} IS NOT NULL AND {b} IS NOT NULL)"
    for a in sorted(profile.NUMERIC_COLUMNS)
    for b in sorted(profile.NUMERIC_COLUMNS)
    if a < b
)


def profile_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cramer's V of every pair of text columns."""
    return dependence.association(tables.articles(spark, data_dir), profile.STRING_COLUMNS)


PROFILE_ASSOCIATION_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, coalesce(sum(n), 0)::BIGINT AS n,
       CASE WHEN least(count(DISTINCT {a}), count(DISTINCT {b})) > 1
            THEN sqrt(greatest(0, sum(n * n / (r * c)) - 1) / (least(count(DISTINCT {a}), count(DISTINCT {b})) - 1)) END AS cramers_v
FROM (SELECT {a}, {b}, n, sum(n) OVER (PARTITION BY {a}) AS r, sum(n) OVER (PARTITION BY {b}) AS c
      FROM (SELECT {a}, {b}, count(*) AS n FROM articles WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY ALL))"""
    for a in sorted(profile.STRING_COLUMNS)
    for b in sorted(profile.STRING_COLUMNS)
    if a < b
)


def profile_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of the integer columns and of the text lengths."""
    values = {c: F.col(c) for c in profile.NUMERIC_COLUMNS} | {c: F.char_length(c) for c in profile.STRING_COLUMNS}
    return distributions.histograms(tables.articles(spark, data_dir), values)


PROFILE_HISTOGRAM_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST(b AS INTEGER) AS bin, lo + b * (hi - lo) / {distributions.BINS} AS lower,
       lo + (b + 1) * (hi - lo) / {distributions.BINS} AS upper,
       (SELECT count(*) FROM articles WHERE CASE WHEN lo = hi THEN 0 ELSE least({distributions.BINS - 1}, {distributions.BINS} * ({x} - lo) // (hi - lo)) END = b AND {c} IS NOT NULL) AS n
FROM (SELECT min({x}) AS lo, max({x}) AS hi FROM articles), range({distributions.BINS}) r(b) WHERE lo < hi OR lo = hi AND b = 0"""
    for c, x in [*((c, c) for c in profile.NUMERIC_COLUMNS), *((c, f"length({c})") for c in profile.STRING_COLUMNS)]
)


def profile_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kinds of characters in each text column."""
    return distributions.character_categories(tables.articles(spark, data_dir), profile.STRING_COLUMNS)
