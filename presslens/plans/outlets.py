"""Queries about outlets as classes: sizes, shares, selections and labels.

Each query function takes a Spark session and the folder holding the corpus
tables and returns a DataFrame. The ``*_SQL`` constants state the same result
in DuckDB SQL over the raw tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens.operators import relational
from presslens.plans.sql_parts import DISTINCT_ARTICLES, parsed
from presslens.sources import tables

DEFAULT_OUTLET = "Corvex Wire"


def articles_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of articles (distinct delivery ids) per outlet: the class sizes."""
    return relational.articles_per_source(tables.articles(spark, data_dir))


ARTICLES_PER_SOURCE_SQL = """
SELECT publication, count(DISTINCT idx) AS n_articles
FROM articles WHERE publication IS NOT NULL GROUP BY publication
"""


def class_proportions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of articles of each outlet."""
    return relational.class_proportions(tables.articles(spark, data_dir))


CLASS_PROPORTIONS_SQL = """
WITH c AS (SELECT publication, count(DISTINCT idx) AS n_articles
           FROM articles WHERE publication IS NOT NULL GROUP BY publication)
SELECT publication, n_articles, n_articles / sum(n_articles) OVER () AS share FROM c
"""


def nonnull_articles_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles with a body per outlet, next to all its articles."""
    return relational.nonnull_articles_per_source(tables.articles(spark, data_dir))


NONNULL_ARTICLES_PER_SOURCE_SQL = f"""
WITH a AS ({DISTINCT_ARTICLES})
SELECT publication, count(article) AS n_with_body, count(*) AS n_articles
FROM a WHERE publication IS NOT NULL GROUP BY publication
"""


def top_sources(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k largest outlets by number of articles, ties by name."""
    return relational.top_sources(tables.articles(spark, data_dir), k)


TOP_SOURCES_SQL = """
WITH c AS (SELECT publication, count(DISTINCT idx) AS n_articles
           FROM articles WHERE publication IS NOT NULL GROUP BY publication)
SELECT CAST(row_number() OVER (ORDER BY n_articles DESC, publication) AS INTEGER) AS rank, publication, n_articles
FROM c ORDER BY rank LIMIT 5
"""


def filter_top_sources(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Articles of the k largest outlets."""
    return relational.filter_top_sources(tables.articles(spark, data_dir), k)


FILTER_TOP_SOURCES_SQL = f"""
WITH c AS (SELECT publication, count(DISTINCT idx) AS n FROM articles
           WHERE publication IS NOT NULL GROUP BY publication),
     t AS (SELECT publication FROM c ORDER BY n DESC, publication LIMIT 5)
SELECT DISTINCT idx, publication FROM articles WHERE publication IN (SELECT publication FROM t)
"""


def filter_source_list(spark: SparkSession, data_dir: str, set_name: str = "balanced_trio") -> DataFrame:
    """Articles of the outlets listed in a named label set, with their position."""
    return relational.filter_source_list(
        tables.articles(spark, data_dir), tables.label_set(spark, data_dir, set_name)
    )


FILTER_SOURCE_LIST_SQL = """
WITH s AS (SELECT publication, min(position) AS position FROM label_sets
           WHERE set_name = 'balanced_trio' GROUP BY publication)
SELECT DISTINCT a.idx, a.publication, s.position FROM articles a JOIN s USING (publication)
"""


def relabel_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlet names replaced by their short display labels, unknown names kept."""
    return relational.relabel_sources(tables.articles(spark, data_dir), tables.outlets(spark, data_dir))


RELABEL_SOURCES_SQL = """
WITH a AS (SELECT DISTINCT idx, publication FROM articles)
SELECT a.idx, a.publication,
       CASE WHEN a.publication IS NULL THEN NULL ELSE coalesce(o.short_label, a.publication) END AS label
FROM a LEFT JOIN outlets o ON o.publication = a.publication
"""


def relabel_known_sources(spark: SparkSession, data_dir: str, set_name: str = "imbalanced") -> DataFrame:
    """Short labels for the outlets of a label set, null for all others."""
    return relational.relabel_known_sources(
        tables.articles(spark, data_dir), tables.outlets(spark, data_dir), tables.label_set(spark, data_dir, set_name)
    )


RELABEL_KNOWN_SOURCES_SQL = """
WITH a AS (SELECT DISTINCT idx, publication FROM articles),
     o AS (SELECT publication, short_label FROM outlets
           WHERE publication IN (SELECT publication FROM label_sets WHERE set_name = 'imbalanced'))
SELECT a.idx, a.publication, o.short_label AS label FROM a LEFT JOIN o ON o.publication = a.publication
"""


def count_in_window(
    spark: SparkSession,
    data_dir: str,
    lo: str = "2016-06-01 00:00:00",
    hi: str = "2019-12-01 00:00:00",
    set_name: str = "mention_panel",
) -> DataFrame:
    """Articles and bodies per outlet of a label set inside a closed date window."""
    return relational.count_in_window(
        tables.articles(spark, data_dir), tables.label_set(spark, data_dir, set_name), lo, hi
    )


COUNT_IN_WINDOW_SQL = f"""
WITH a AS ({DISTINCT_ARTICLES}),
     s AS (SELECT DISTINCT publication FROM label_sets WHERE set_name = 'mention_panel'),
     i AS (SELECT * FROM a WHERE {parsed()} BETWEEN TIMESTAMP '2016-06-01 00:00:00' AND TIMESTAMP '2019-12-01 00:00:00')
SELECT s.publication, count(i.idx) AS n_rows, count(i.article) AS n_with_body
FROM s LEFT JOIN i ON i.publication = s.publication GROUP BY s.publication
"""


def class_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest and smallest class, their ratio and the first outlet's share per label set."""
    return relational.class_imbalance(tables.articles(spark, data_dir), tables.label_sets(spark, data_dir))


CLASS_IMBALANCE_SQL = """
WITH b AS (SELECT publication, count(DISTINCT idx) AS n FROM articles
           WHERE article IS NOT NULL AND publication IS NOT NULL GROUP BY publication),
     l AS (SELECT set_name, publication, min(position) AS position FROM label_sets GROUP BY ALL),
     j AS (SELECT l.set_name, l.position, coalesce(b.n, 0) AS n FROM l LEFT JOIN b USING (publication))
SELECT set_name, CAST(count(*) AS INTEGER) AS n_classes, max(n) AS max_n, min(n) AS min_n,
       CASE WHEN min(n) > 0 THEN max(n) / min(n) END AS ratio,
       CASE WHEN sum(n) > 0 THEN arg_min(n, position) / sum(n) END AS first_share
FROM j GROUP BY set_name
"""


def filter_one_source(spark: SparkSession, data_dir: str, publication: str = DEFAULT_OUTLET) -> DataFrame:
    """Every column of one outlet's articles, one row per delivery id."""
    return relational.filter_one_source(tables.articles(spark, data_dir), publication)


FILTER_ONE_SOURCE_SQL = f"SELECT DISTINCT * FROM articles WHERE publication = '{DEFAULT_OUTLET}'"


def filter_non_null_text(
    spark: SparkSession, data_dir: str, set_name: str = "imbalanced", text_column: str = "article"
) -> DataFrame:
    """Articles of a label set that carry the chosen text: the rows a classifier may use."""
    return relational.filter_non_null_text(
        tables.articles(spark, data_dir), tables.label_set(spark, data_dir, set_name), text_column
    )


FILTER_NON_NULL_TEXT_SQL = """
SELECT DISTINCT a.idx, a.publication, a.article AS text FROM articles a
WHERE a.article IS NOT NULL
  AND a.publication IN (SELECT publication FROM label_sets WHERE set_name = 'imbalanced')
"""


def approx_distinct_authors(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct bylines per outlet from a one-pass HyperLogLog++ sketch."""
    articles = tables.articles(spark, data_dir)
    return (
        articles.where(F.col("publication").isNotNull())
        .groupBy("publication")
        .agg(F.approx_count_distinct("author", rsd).cast("double").alias("n_authors"))
    )
