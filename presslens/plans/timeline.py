"""Queries over publication dates, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens.operators import temporal
from presslens.plans.sql_parts import DISTINCT_ARTICLES, parsed
from presslens.session import small_list
from presslens.sources import tables


def date_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates that parse in neither accepted format, per outlet."""
    return temporal.date_parse_failures(tables.articles(spark, data_dir))


DATE_PARSE_FAILURES_SQL = f"""
WITH a AS ({DISTINCT_ARTICLES})
SELECT publication, count(*) AS n_rows, count(*) FILTER (WHERE date IS NOT NULL AND {parsed()} IS NULL) AS n_failed
FROM a GROUP BY publication
"""


def monthly_counts_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles per outlet and calendar month, labelled by month end."""
    return temporal.monthly_counts_long(tables.articles(spark, data_dir))


MONTHLY_COUNTS_LONG_SQL = f"""
WITH a AS ({DISTINCT_ARTICLES})
SELECT publication, last_day(CAST({parsed()} AS DATE)) AS month_end, count(*) AS n_articles
FROM a WHERE publication IS NOT NULL AND {parsed()} IS NOT NULL GROUP BY ALL
"""


def panel_columns(spark: SparkSession, data_dir: str, set_name: str = "mention_panel") -> list[tuple[str, str]]:
    """(publication, column name) of a label set, ordered by position; the column is the lower-cased short label."""
    listed = tables.label_set(spark, data_dir, set_name).join(
        tables.outlets(spark, data_dir).select("publication", "short_label"), "publication", "left"
    )
    rows = listed.select(
        "position", "publication", F.lower(F.regexp_replace(F.coalesce("short_label", "publication"), "[^A-Za-z0-9]+", "_")).alias("c")
    )
    pairs = small_list(rows.select(F.struct("position", "publication", "c").alias("s")), "s")
    return [(r["publication"], r["c"]) for r in pairs]


def monthly_counts_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles per month of the five panel outlets, one zero-filled column per outlet."""
    return temporal.monthly_counts_pivot(tables.articles(spark, data_dir), panel_columns(spark, data_dir))


MONTHLY_COUNTS_PIVOT_SQL = f"""
WITH a AS ({DISTINCT_ARTICLES}),
     p AS (SELECT a.*, date_trunc('month', {parsed()})::DATE AS year_month FROM a
           WHERE publication IN (SELECT publication FROM label_sets WHERE set_name = 'mention_panel') AND {parsed()} IS NOT NULL)
SELECT year_month,
       count(*) FILTER (WHERE publication = 'Daily Meridian') AS meridian,
       count(*) FILTER (WHERE publication = 'Quillmark Courier') AS quillmark,
       count(*) FILTER (WHERE publication = 'Corvex Wire') AS corvex,
       count(*) FILTER (WHERE publication = 'Velmora Times') AS velmora,
       count(*) FILTER (WHERE publication = 'Brasston Ledger') AS brasston
FROM p GROUP BY year_month
"""


def coverage_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last publication moment per outlet."""
    return temporal.coverage_per_source(tables.articles(spark, data_dir))


COVERAGE_PER_SOURCE_SQL = f"""
WITH a AS (SELECT publication, {parsed()} AS ts FROM ({DISTINCT_ARTICLES}))
SELECT publication, min(ts) AS first_at, max(ts) AS last_at, count(*) AS n_articles
FROM a WHERE publication IS NOT NULL AND ts IS NOT NULL GROUP BY publication
"""


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global earliest and latest publication moment with parsed and failed counts."""
    return temporal.date_range(tables.articles(spark, data_dir))


DATE_RANGE_SQL = f"""
WITH a AS (SELECT {parsed()} AS ts FROM ({DISTINCT_ARTICLES}))
SELECT min(ts) AS min_at, max(ts) AS max_at, count(ts) AS n_parsed, count(*) - count(ts) AS n_failed FROM a
"""


def common_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time window covered by every outlet of a scope."""
    return temporal.common_window(tables.articles(spark, data_dir), tables.label_sets(spark, data_dir))


COMMON_WINDOW_SQL = f"""
WITH a AS (SELECT publication, {parsed()} AS ts FROM ({DISTINCT_ARTICLES})),
     c AS (SELECT publication, min(ts) AS f, max(ts) AS l FROM a
           WHERE publication IS NOT NULL AND ts IS NOT NULL GROUP BY publication),
     s AS (SELECT 'all' AS scope, f, l FROM c
           UNION ALL
           SELECT ls.set_name AS scope, c.f, c.l FROM (SELECT DISTINCT set_name, publication FROM label_sets) ls
           JOIN c USING (publication))
SELECT scope, max(f) AS window_start, min(l) AS window_end, max(f) > min(l) AS is_empty,
       CAST(count(*) AS INTEGER) AS n_outlets FROM s GROUP BY scope
"""
