"""What outlets write about, month by month: their leading words and how far apart their vocabularies are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslens.functions.dates import month_start, parse_published_at
from presslens.operators.lexicon import cleaned_articles, counted_words
from presslens.operators.ordering import running_before
from presslens.session import bounded_broadcast, checkpoint


def monthly_words(articles: DataFrame, stop: list[str]) -> DataFrame:
    """(publication, year_month, term, n, n_words): occurrences of each counted word, and of all, by outlet and month."""
    rows = cleaned_articles(articles.where(F.col("publication").isNotNull()), "date")
    placed = rows.select("publication", month_start(parse_published_at("date")).alias("year_month"), "clean_text")
    words = placed.where(F.col("year_month").isNotNull()).select(
        "publication", "year_month", F.explode(counted_words(F.col("clean_text"), stop)).alias("term")
    )
    counts = checkpoint(words.groupBy("publication", "year_month", "term").agg(F.count(F.lit(1)).alias("n")))
    sizes = counts.groupBy("publication", "year_month").agg(F.sum("n").alias("n_words"))
    return counts.join(bounded_broadcast(sizes), ["publication", "year_month"])


def agenda_by_month(articles: DataFrame, stop: list[str], n_top: int = 15) -> DataFrame:
    """(publication, year_month, rank, term, n, share, previous_rank): leading words of each month.

    ``previous_rank`` is the place of the word among all words of the outlet in
    the month before, null if it did not occur then.
    """
    counts = monthly_words(articles, stop)
    ranked = running_before(counts, ["publication", "year_month"], [F.desc("n"), F.asc("term")])
    ranked = ranked.withColumn("rank", F.col("before") + 1)
    before = ranked.select(
        "publication", "term", F.add_months("year_month", 1).alias("year_month"), F.col("rank").alias("previous_rank")
    )
    top = ranked.where(F.col("rank") <= n_top)
    return bounded_broadcast(top).join(before, ["publication", "year_month", "term"], "left").select(
        "publication", "year_month", F.col("rank").cast("int").alias("rank"), "term", "n", (F.col("n") / F.col("n_words")).alias("share"), "previous_rank"
    )


def vocabulary_distance(articles: DataFrame, stop: list[str]) -> DataFrame:
    """(year_month, publication_a, publication_b, n_words_a, n_words_b, distance) for every two outlets of a month.

    The distance is the Jensen-Shannon divergence of their word shares in bits: 0
    for equal shares, 1 without a common word. A word that only one outlet uses
    adds half its share, so only common words are compared: the outlets that
    use a word in a month, at most one entry for each outlet, meet in one row.
    """
    counts = monthly_words(articles, stop)
    sizes = checkpoint(counts.select("year_month", "publication", "n_words").distinct())
    a, b = (sizes.select("year_month", *[F.col(c).alias(f"{c}_{s}") for c in ("publication", "n_words")]) for s in "ab")
    pairs = a.join(b, "year_month").where("publication_a < publication_b")

    users = counts.groupBy("year_month", "term").agg(
        F.collect_list(F.struct("publication", (F.col("n") / F.col("n_words")).alias("p"))).alias("users")
    )
    first = users.where(F.size("users") > 1).select("year_month", "users", F.inline("users")).withColumnRenamed("publication", "publication_a")
    met = first.select("year_month", "publication_a", "p", F.explode("users").alias("other")).where(F.col("other.publication") > F.col("publication_a"))
    p, q = F.col("p"), F.col("other.p")
    saved = p + q - p * F.log2(2 * p / (p + q)) - q * F.log2(2 * q / (p + q))
    common = met.groupBy("year_month", "publication_a", F.col("other.publication").alias("publication_b")).agg(F.sum(saved).alias("saved"))
    distance = F.greatest(F.lit(0.0), 1 - F.coalesce("saved", F.lit(0.0)) / 2)
    return pairs.join(common, ["year_month", "publication_a", "publication_b"], "left").select(
        "year_month", "publication_a", "publication_b", "n_words_a", "n_words_b", distance.alias("distance")
    )
