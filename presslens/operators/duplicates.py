"""Repeated bodies and titles across articles and outlets.

Bodies are grouped by their SHA-256 digest, so the shuffle moves 32 bytes per
article instead of the text. Outlet pairs are formed from the small set of
outlets that share one text: texts are first reduced to their sorted outlet
set, equal sets are counted once, and only then are the pairs of each
distinct set listed, so no pair is emitted per article.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presslens.functions.dates import parse_published_at
from presslens.sources.tables import distinct_articles


def body_digest(c: str | Column = "article") -> Column:
    return F.unhex(F.sha2(F.col(c) if isinstance(c, str) else c, 256))


def _pairs(sorted_set: Column) -> Column:
    """All (a, b) with a before b of a sorted array of two or more elements."""
    n = F.size(sorted_set)
    return F.flatten(
        F.transform(
            F.sequence(F.lit(1), n - 1),
            lambda i: F.transform(
                F.sequence(i + 1, n),
                lambda j: F.struct(
                    F.element_at(sorted_set, i).alias("publication_a"),
                    F.element_at(sorted_set, j).alias("publication_b"),
                ),
            ),
        )
    )


def _shared_by_pair(keyed: DataFrame, key: str, extra_aggs: list[Column], extra_out: list[Column]) -> DataFrame:
    """Per outlet pair, the number of distinct keys both carry."""
    per_key = keyed.groupBy(key).agg(F.array_sort(F.collect_set("publication")).alias("_set"), *extra_aggs)
    shared = per_key.where(F.size("_set") > 1)
    per_set = shared.groupBy("_set").agg(F.count(F.lit(1)).alias("_n"), *extra_out)
    return per_set.select("*", F.explode(_pairs(F.col("_set"))).alias("_pair"))


def common_titles(articles: DataFrame, example_length: int = 100) -> DataFrame:
    """(publication_a, publication_b, n_common, example) for outlets sharing titles."""
    rows = articles.where(F.col("publication").isNotNull()).select("publication", "title").distinct()
    pairs = _shared_by_pair(rows, "title", [F.first("title").alias("_title")], [F.min("_title").alias("_example")])
    return (
        pairs.groupBy(F.col("_pair.publication_a").alias("publication_a"), F.col("_pair.publication_b").alias("publication_b"))
        .agg(F.sum("_n").alias("n_common"), F.min("_example").alias("_example"))
        .select("publication_a", "publication_b", "n_common", F.substring("_example", 1, example_length).alias("example"))
    )


def duplicate_texts(articles: DataFrame) -> DataFrame:
    """(first_idx, n_rows, n_outlets, length) of bodies carried by two or more idx."""
    rows = distinct_articles(
        articles.where(F.col("article").isNotNull()).select(
            "idx", "publication", body_digest().alias("_digest"), F.length("article").alias("length")
        )
    )
    return (
        rows.groupBy("_digest")
        .agg(
            F.min("idx").alias("first_idx"),
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("publication").alias("n_outlets"),
            F.first("length").alias("length"),
        )
        .where(F.col("n_rows") > 1)
        .select("first_idx", "n_rows", "n_outlets", "length")
    )


def cross_source_duplicates(articles: DataFrame) -> DataFrame:
    """(publication_a, publication_b, n_shared): distinct bodies published by both outlets."""
    rows = (
        articles.where(F.col("article").isNotNull() & F.col("publication").isNotNull())
        .select("publication", body_digest().alias("_digest"))
        .distinct()
    )
    pairs = _shared_by_pair(rows, "_digest", [], [])
    return pairs.groupBy(
        F.col("_pair.publication_a").alias("publication_a"), F.col("_pair.publication_b").alias("publication_b")
    ).agg(F.sum("_n").alias("n_shared"))


def wire_matches(articles: DataFrame, wires: dict[str, str]) -> DataFrame:
    """What each article of other outlets shares with the wire services.

    ``wires`` maps the name of a wire outlet to the term it is searched by.
    Returns idx, publication, mentions_wire, same_body, same_title and
    after_wire, which says that the article is dated no earlier than the first
    wire article with its body. Only digests and flags are shuffled.
    """
    body = F.lower(F.coalesce("article", F.lit("")))
    named = F.exists(F.array(*[F.lit(t) for t in wires.values()]).cast("array<string>"), lambda t: F.contains(body, t))
    rows = distinct_articles(
        articles.where(F.col("publication").isNotNull()).select(
            "idx", "publication", F.to_date(parse_published_at("date")).alias("day"), named.alias("mentions_wire"),
            body_digest("article").alias("body"), body_digest("title").alias("title"),
        )
    )
    from_wire = F.col("publication").isin(list(wires))
    bodies = rows.where(from_wire & F.col("body").isNotNull()).groupBy("body").agg(F.min("day").alias("first_day"), F.lit(True).alias("same_body"))
    titles = rows.where(from_wire & F.col("title").isNotNull()).groupBy("title").agg(F.lit(True).alias("same_title"))
    found = rows.where(~from_wire).join(bodies, "body", "left").join(titles, "title", "left")
    return found.select(
        "idx", "publication", "mentions_wire",
        *[F.coalesce(c, F.lit(False)).alias(c) for c in ("same_body", "same_title")],
        F.coalesce(F.col("day") >= F.col("first_day"), F.lit(False)).alias("after_wire"),
    )


def syndication_counts(matches: DataFrame) -> DataFrame:
    """Per outlet, how many articles each finding of ``wire_matches`` holds for."""
    names = {"mentions_wire": "n_mention", "same_body": "n_same_body", "same_title": "n_same_title", "after_wire": "n_after_wire"}
    return matches.groupBy("publication").agg(
        F.count(F.lit(1)).alias("n_articles"), *[F.count_if(F.col(c)).alias(name) for c, name in names.items()]
    )
