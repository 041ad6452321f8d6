"""Declared schemas of the input tables and the default job parameters.

Every table is read with one of these schemas so that a small or all-null
sample can never change a column type.
"""

from __future__ import annotations

from pyspark.sql import types as T

ARTICLES = T.StructType(
    [
        T.StructField("idx", T.LongType()),
        T.StructField("article_idx", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("author", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("article", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("section", T.StringType()),
        T.StructField("publication", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

ARTICLE_REVISIONS = T.StructType(
    [
        T.StructField("revision_id", T.LongType()),
        T.StructField("idx", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("revised_at", T.TimestampType()),
        T.StructField("title", T.StringType()),
        T.StructField("article", T.StringType()),
        T.StructField("section", T.StringType()),
        T.StructField("author", T.StringType()),
    ]
)

OUTLETS = T.StructType(
    [
        T.StructField("outlet_id", T.LongType()),
        T.StructField("publication", T.StringType()),
        T.StructField("short_label", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("domain", T.StringType()),
        T.StructField("search_term", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("aliases", T.ArrayType(T.StringType())),
    ]
)

STOPWORDS = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("list_name", T.StringType()),
    ]
)

LABEL_SETS = T.StructType(
    [
        T.StructField("set_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("publication", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "articles": ARTICLES,
    "article_revisions": ARTICLE_REVISIONS,
    "outlets": OUTLETS,
    "stopwords": STOPWORDS,
    "label_sets": LABEL_SETS,
}

# Typed article table written by the ingest jobs.
TYPED_ARTICLES = T.StructType(
    [
        T.StructField("idx", T.LongType()),
        T.StructField("article_idx", T.LongType()),
        T.StructField("publication", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("year_month", T.DateType()),
        T.StructField("title", T.StringType()),
        T.StructField("article", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("section", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("is_valid", T.BooleanType()),
    ]
)

# Default parameters of the experiments.
TOP_K_SOURCES = 5
N_TOP_WORDS = 15
MAX_CLOUD_WORDS = 150
MAX_FEATURES = 20000
TEST_SHARE = 0.3
SEED = 42
MIN_WORD_LENGTH = 3  # words of two code points or fewer are left out of word statistics
