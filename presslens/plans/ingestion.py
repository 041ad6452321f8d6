"""Ingest, correction-merge and CSV interchange jobs, each writing under the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presslens import schema
from presslens.plans.sql_parts import DISTINCT_ARTICLES, parsed
from presslens.session import new_output_dir
from presslens.sources import ingest, tables


def ingest_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed article table: one row per idx, parsed dates, validity flag; invalid rows quarantined."""
    return ingest.ingest_articles(tables.articles(spark, data_dir), new_output_dir(spark, "ingest_articles"))


INGEST_ARTICLES_SQL = f"""
WITH a AS ({DISTINCT_ARTICLES})
SELECT idx, article_idx, publication, {parsed()} AS published_at, CAST(date_trunc('month', {parsed()}) AS DATE) AS year_month,
       title, article, author, section, url, ingested_at,
       publication IS NOT NULL AND {parsed()} IS NOT NULL AS is_valid
FROM a
"""


def apply_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article table with the correction feed merged: updates per field, deletes removed."""
    return ingest.apply_revisions(
        tables.articles(spark, data_dir), tables.revisions(spark, data_dir), new_output_dir(spark, "apply_revisions")
    )


APPLY_REVISIONS_SQL = f"""
WITH a AS (SELECT DISTINCT idx, article_idx, publication, title, article, section, author FROM articles),
     r AS (SELECT DISTINCT ON (revision_id) revision_id, idx, lower(trim(op)) AS op, revised_at, title, article, section, author
           FROM article_revisions),
     k AS (SELECT * FROM r WHERE op IN ('update', 'delete') AND idx IN (SELECT idx FROM a)),
     g AS (SELECT idx, arg_max(op, (revised_at, revision_id)) AS last_op, count(*) AS n, max(revised_at) AS last_at,
                  arg_max(title, (revised_at, revision_id)) FILTER (WHERE op = 'update' AND title IS NOT NULL) AS t,
                  arg_max(article, (revised_at, revision_id)) FILTER (WHERE op = 'update' AND article IS NOT NULL) AS b,
                  arg_max(section, (revised_at, revision_id)) FILTER (WHERE op = 'update' AND section IS NOT NULL) AS s,
                  arg_max(author, (revised_at, revision_id)) FILTER (WHERE op = 'update' AND author IS NOT NULL) AS w
           FROM k GROUP BY idx)
SELECT a.idx, a.article_idx, a.publication, coalesce(g.t, a.title) AS title, coalesce(g.b, a.article) AS article,
       coalesce(g.s, a.section) AS section, coalesce(g.w, a.author) AS author,
       CAST(coalesce(g.n, 0) AS INTEGER) AS n_revisions, g.last_at AS last_revised_at
FROM a LEFT JOIN g USING (idx) WHERE coalesce(g.last_op, 'update') <> 'delete'
"""


def export_articles_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the article table (one row per idx) as CSV and read it back with the declared schema."""
    path = new_output_dir(spark, "export_articles_csv")
    ingest.write_csv(tables.unique_articles(spark, data_dir), path)
    return ingest.read_csv(spark, path, schema.ARTICLES)


EXPORT_ARTICLES_CSV_SQL = DISTINCT_ARTICLES


def article_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full history of every article under the correction feed."""
    return ingest.article_versions(tables.articles(spark, data_dir), tables.revisions(spark, data_dir))


ARTICLE_VERSIONS_SQL = f"""
WITH a AS (SELECT DISTINCT idx, title, article, section, author FROM articles),
     r AS (SELECT DISTINCT ON (revision_id) revision_id, idx, lower(trim(op)) AS op, revised_at, title, article, section, author
           FROM article_revisions),
     k AS (SELECT *, row_number() OVER (PARTITION BY idx ORDER BY revised_at, revision_id) AS v
           FROM r WHERE op IN ('update', 'delete') AND idx IN (SELECT idx FROM a)),
     g AS (SELECT k.idx, k.v, k.revised_at, k.op,
                  arg_max(u.title, u.v) FILTER (WHERE u.title IS NOT NULL) AS t, arg_max(u.article, u.v) FILTER (WHERE u.article IS NOT NULL) AS b,
                  arg_max(u.section, u.v) FILTER (WHERE u.section IS NOT NULL) AS s, arg_max(u.author, u.v) FILTER (WHERE u.author IS NOT NULL) AS w
           FROM k LEFT JOIN k u ON u.idx = k.idx AND u.v <= k.v AND u.op = 'update' GROUP BY ALL)
SELECT idx, 0 AS version, CAST(NULL AS TIMESTAMP) AS valid_from, (SELECT revised_at FROM k WHERE k.idx = a.idx AND v = 1) AS valid_to,
       false AS is_deleted, title, article, section, author FROM a
UNION ALL
SELECT g.idx, CAST(g.v AS INTEGER), g.revised_at, n.revised_at, g.op = 'delete',
       coalesce(g.t, a.title), coalesce(g.b, a.article), coalesce(g.s, a.section), coalesce(g.w, a.author)
FROM g JOIN a USING (idx) LEFT JOIN k n ON n.idx = g.idx AND n.v = g.v + 1
"""
