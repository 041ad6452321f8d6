"""Ingest the raw delivery into the typed article table; merge the correction feed; CSV interchange.

Tables are written as versions (see ``versions``): new input is added to what a
table holds, a failed write is never read, and running a job again on the same
input changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presslens import schema
from presslens.functions.dates import month_start, parse_published_at
from presslens.sources import versions
from presslens.sources.tables import distinct_articles

TYPED_COLUMNS = [f.name for f in schema.TYPED_ARTICLES.fields]


def typed_articles(articles: DataFrame) -> DataFrame:
    """One row per idx with published_at, year_month and is_valid; other columns unchanged."""
    rows = distinct_articles(articles)
    published = parse_published_at("date")
    return rows.select(
        "idx",
        "article_idx",
        "publication",
        published.alias("published_at"),
        month_start(published).alias("year_month"),
        "title",
        "article",
        "author",
        "section",
        "url",
        "ingested_at",
        (F.col("publication").isNotNull() & published.isNotNull()).alias("is_valid"),
    )


def quarantine_reason() -> F.Column:
    return F.concat_ws(
        "; ",
        F.when(F.col("publication").isNull(), F.lit("publication is null")),
        F.when(F.col("published_at").isNull(), F.lit("date does not parse")),
    )


def ingest_articles(articles: DataFrame, table_dir: str) -> DataFrame:
    """Add deliveries to the typed table ``table_dir``/articles and invalid rows with their reason
    to ``table_dir``/quarantine; return the typed table as it stands. An idx already there adds nothing."""
    spark = articles.sparkSession
    versions.add_unseen(typed_articles(articles), f"{table_dir}/articles", "idx")
    written = versions.read_current(spark, f"{table_dir}/articles", schema.TYPED_ARTICLES)
    bad = written.where(~F.col("is_valid")).withColumn("reason", quarantine_reason())
    versions.add_unseen(bad, f"{table_dir}/quarantine", "idx")
    return written


def normalised_revisions(revisions: DataFrame) -> DataFrame:
    """One row per revision_id with op trimmed and lower-cased."""
    return revisions.dropDuplicates(["revision_id"]).withColumn("op", F.lower(F.trim("op")))


def merge_revisions(articles: DataFrame, revisions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(merged articles, quarantined revisions).

    Revisions of an idx apply in (revised_at, revision_id) order: the last one
    decides deletion; each field takes the last non-null update value.
    """
    base = distinct_articles(
        articles.select("idx", "article_idx", "publication", "title", "article", "section", "author")
    )
    revs = normalised_revisions(revisions)
    known = revs.join(base.select("idx"), "idx", "left_semi")
    applicable = known.where(F.col("op").isin("update", "delete"))
    quarantine = revs.join(applicable.select("revision_id"), "revision_id", "left_anti").withColumn(
        "reason",
        F.when(F.col("op").isin("update", "delete"), F.lit("unknown idx")).otherwise(F.lit("unknown op")),
    )
    order = F.struct("revised_at", "revision_id")
    is_update = F.col("op") == "update"
    fields = ["title", "article", "section", "author"]
    per_idx = applicable.groupBy("idx").agg(
        F.max_by("op", order).alias("_last_op"),
        F.count(F.lit(1)).cast("int").alias("n_revisions"),
        F.max("revised_at").alias("last_revised_at"),
        *[F.max_by(f, F.when(is_update & F.col(f).isNotNull(), order)).alias(f"_new_{f}") for f in fields],
    )
    merged = base.join(per_idx, "idx", "left").where(F.coalesce(F.col("_last_op"), F.lit("update")) != "delete")
    return (
        merged.select(
            "idx",
            "article_idx",
            "publication",
            *[F.coalesce(F.col(f"_new_{f}"), F.col(f)).alias(f) for f in fields],
            F.coalesce("n_revisions", F.lit(0)).cast("int").alias("n_revisions"),
            "last_revised_at",
        ),
        quarantine,
    )


def article_versions(articles: DataFrame, revisions: DataFrame) -> DataFrame:
    """Every state of every article: as delivered (version 0) and after each of its revisions.

    Fields hold the last non-null value an update gave, else the delivered one.
    A version holds from its revision to the next. Revisions of unknown articles
    or with an unknown op are left out.
    """
    fields = ["title", "article", "section", "author"]
    delivered = distinct_articles(articles.select("idx", *fields)).select(
        "idx", F.lit(None).cast("timestamp").alias("valid_from"), F.lit(None).cast("bigint").alias("revision_id"),
        F.lit("delivered").alias("op"), *fields,
    )
    revised = normalised_revisions(revisions).where(F.col("op").isin("update", "delete")).select(
        "idx", F.col("revised_at").alias("valid_from"), "revision_id", "op",
        *[F.when(F.col("op") == "update", F.col(f)).alias(f) for f in fields],
    )
    # The delivered state has no time and so sorts first.
    in_time = Window.partitionBy("idx").orderBy("valid_from", "revision_id")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        delivered.unionByName(revised)
        .select(
            "idx",
            (F.row_number().over(in_time) - 1).alias("version"),
            "valid_from",
            F.lead("valid_from").over(in_time).alias("valid_to"),
            (F.col("op") == "delete").alias("is_deleted"),
            *[F.last(f, ignorenulls=True).over(so_far).alias(f) for f in fields],
            F.first("op").over(so_far).alias("_first_op"),
        )
        .where("_first_op = 'delivered'")
        .drop("_first_op")
    )


def apply_revisions(articles: DataFrame, revisions: DataFrame, table_dir: str) -> DataFrame:
    """Merge a correction feed into the article table ``table_dir``/articles in place.

    Articles and revisions not seen before are kept as delivered, and the
    table is rebuilt from all of them. So a feed applied twice changes
    nothing, and a revision that arrives late takes its place in time.
    """
    spark = articles.sparkSession
    delivered, feed = f"{table_dir}/delivered", f"{table_dir}/revisions"
    versions.add_unseen(distinct_articles(articles), delivered, "idx")
    versions.add_unseen(revisions.dropDuplicates(["revision_id"]), feed, "revision_id")
    merged, quarantine = merge_revisions(
        versions.read_current(spark, delivered, articles.schema), versions.read_current(spark, feed, revisions.schema)
    )
    versions.replace_table(merged, f"{table_dir}/articles")
    versions.replace_table(quarantine, f"{table_dir}/quarantine")
    return versions.read_current(spark, f"{table_dir}/articles", merged.schema)


# Stands for null. Strings that are backslashes and an N carry one backslash more in the files.
NULL_MARK = r"\N"

# CSV interchange: RFC 4180 quoting with doubled quotes, nothing trimmed, microsecond timestamps.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "nullValue": NULL_MARK,
    "emptyValue": "",
}


def _strings(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    return df.select(
        *[F.regexp_replace(name, pattern, replacement).alias(name) if kind == "string" else name for name, kind in df.dtypes]
    )


def write_csv(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write ``df`` as CSV files with a header.

    Output that is already there stays as it is, unless ``overwrite`` asks for
    a new version, which readers then get.
    """
    spark = df.sparkSession
    if overwrite or not versions.current_paths(spark, path):
        marked = _strings(df, r"\A(\\+N)\z", r"\\$1")
        marked.write.options(**CSV_OPTIONS | {"emptyValue": '""'}).csv(versions.next_path(spark, path, "base"))


def read_csv(spark: SparkSession, path: str, declared=schema.ARTICLES) -> DataFrame:
    """Read CSV files written by ``write_csv`` with a declared schema."""
    files = spark.read.schema(declared).options(**CSV_OPTIONS).option("mode", "FAILFAST")
    return _strings(files.csv(versions.current_paths(spark, path)), r"\A\\(\\+N)\z", "$1")
