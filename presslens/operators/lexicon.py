"""Word statistics: counts and lengths per article, top words, word-cloud weights.

Tokens are exploded from per-row arrays and counted with map-side partial
aggregation; top-n per outlet uses ``row_number`` under a rank filter, which
Spark plans as a group limit before the shuffle, so only n rows per outlet
and task move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presslens.functions.dates import parse_published_at
from presslens.functions.text import clean_text, without_words, word_count, words
from presslens.session import bounded_broadcast, checkpoint
from presslens.sources.tables import distinct_articles, distinct_texts


def cleaned_articles(articles: DataFrame, *extra: str) -> DataFrame:
    """(idx, publication, clean_text, extra...) over distinct idx."""
    rows = distinct_texts(articles.select("idx", "publication", "article", *extra))
    return rows.withColumn("clean_text", clean_text("article")).drop("article")


def clean_texts(articles: DataFrame) -> DataFrame:
    """(idx, clean_text, clean_title) over distinct idx."""
    rows = distinct_texts(articles.select("idx", "article", "title"))
    return rows.select("idx", clean_text("article").alias("clean_text"), clean_text("title").alias("clean_title"))


def word_counts(articles: DataFrame) -> DataFrame:
    """(idx, publication, word_count) of the cleaned body."""
    cleaned = articles.select("idx", "publication", clean_text("article").alias("clean_text"))
    return distinct_articles(cleaned.select("idx", "publication", word_count("clean_text").alias("word_count")))


def word_stats(articles: DataFrame) -> DataFrame:
    """Per outlet: n_articles, mean, exact median, total and max of word counts.

    Word counts take few distinct values, so the exact median keeps a small
    value histogram per outlet however many articles it has.
    """
    wc = word_counts(articles).where(F.col("publication").isNotNull())
    return wc.groupBy("publication").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.avg("word_count").alias("mean_words"),
        F.percentile("word_count", 0.5).alias("median_words"),
        F.sum("word_count").cast("bigint").alias("total_words"),
        F.max("word_count").alias("max_words"),
    )


def boxplot_stats(articles: DataFrame) -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and outlier count of word counts per outlet."""
    wc = word_counts(articles).where(F.col("publication").isNotNull())
    q = wc.groupBy("publication").agg(F.percentile("word_count", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"))
    q = q.select(
        "publication",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    ).withColumn("_iqr", F.col("q3") - F.col("q1"))
    fences = q.withColumn("_lo", F.col("q1") - 1.5 * F.col("_iqr")).withColumn("_hi", F.col("q3") + 1.5 * F.col("_iqr"))
    joined = wc.join(bounded_broadcast(fences.select("publication", "_lo", "_hi")), "publication")
    v = F.col("word_count")
    inside = (v >= F.col("_lo")) & (v <= F.col("_hi"))
    whiskers = joined.groupBy("publication").agg(
        F.min(F.when(inside, v)).cast("double").alias("whisker_low"),
        F.max(F.when(inside, v)).cast("double").alias("whisker_high"),
        F.count_if(~inside).cast("bigint").alias("n_outliers"),
    )
    return q.join(whiskers, "publication").select(
        "publication", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"
    )


def approx_word_count_quantiles(articles: DataFrame, probs=(0.25, 0.5, 0.75, 0.9), accuracy: int = 10000) -> DataFrame:
    """(publication, p, word_count) from a mergeable quantile sketch per outlet."""
    wc = word_counts(articles).where(F.col("publication").isNotNull())
    q = wc.groupBy("publication").agg(
        F.percentile_approx("word_count", F.array(*[F.lit(float(p)) for p in probs]), accuracy).alias("_q")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_q").alias("word_count"))
    return q.select("publication", F.explode(pairs).alias("x")).select(
        "publication", F.col("x.p").alias("p"), F.col("x.word_count").cast("int").alias("word_count")
    )


def counted_words(clean: F.Column, stop: list[str], min_length: int = 3) -> F.Column:
    """Words of a cleaned text with stopwords and short words removed."""
    kept = F.filter(words(clean), lambda t: F.length(t) >= min_length)
    return without_words(kept, stop)


def tokens_filtered(articles: DataFrame, stop: list[str]) -> DataFrame:
    """(idx, term, n): occurrences of each counted word per body."""
    rows = cleaned_articles(articles)
    exploded = rows.select("idx", F.explode(counted_words(F.col("clean_text"), stop)).alias("term"))
    return exploded.groupBy("idx", "term").agg(F.count(F.lit(1)).cast("int").alias("n"))


def top_terms(counts: DataFrame, group_cols: list[str], n_top: int, count_col: str = "n") -> DataFrame:
    """Ranks 1..n_top of terms per group by count descending, term ascending."""
    order = [F.desc(count_col), F.asc("term")]
    if not group_cols:
        top = counts.orderBy(*order).limit(n_top)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n_top)


def top_words_per_source(articles: DataFrame, stop: list[str], n_top: int = 15) -> DataFrame:
    """(publication, rank, term, n): the most frequent counted words of each outlet."""
    rows = cleaned_articles(articles).where(F.col("publication").isNotNull())
    exploded = rows.select("publication", F.explode(counted_words(F.col("clean_text"), stop)).alias("term"))
    counts = exploded.groupBy("publication", "term").agg(F.count(F.lit(1)).alias("n"))
    return top_terms(counts, ["publication"], n_top).select("publication", "rank", "term", "n")


def distinctiveness(counts: DataFrame, scope_cols: list[str]) -> DataFrame:
    """Add ``n_elsewhere`` and ``score`` to counts (scope..., publication, term, n).

    With p the share of a term among an outlet's words and q its smoothed share
    among the words of all other outlets in the scope, the score is p * ln(p / q):
    high for words that are frequent here and rare elsewhere.
    """
    counts = checkpoint(counts)
    sizes = counts.groupBy(*scope_cols, "publication").agg(F.sum("n").alias("_size"))
    others = F.sum("_size").over(Window.partitionBy(*scope_cols)) - F.col("_size")
    sized = counts.join(bounded_broadcast(sizes.withColumn("_others", others)), [*scope_cols, "publication"])
    elsewhere = F.sum("n").over(Window.partitionBy(*scope_cols, "term")) - F.col("n")
    here = F.col("n") / F.col("_size")
    there = (F.col("n_elsewhere") + 1) / (F.col("_others") + 1)
    return sized.withColumn("n_elsewhere", elsewhere).withColumn("score", here * F.ln(here / there)).drop("_size", "_others")


def distinctive_words_per_source(articles: DataFrame, stop: list[str], n_top: int = 15) -> DataFrame:
    """(publication, rank, term, n, n_elsewhere, score): the words that set each outlet apart."""
    rows = cleaned_articles(articles).where(F.col("publication").isNotNull())
    exploded = rows.select("publication", F.explode(counted_words(F.col("clean_text"), stop)).alias("term"))
    scored = distinctiveness(exploded.groupBy("publication", "term").agg(F.count(F.lit(1)).alias("n")), [])
    return top_terms(scored, ["publication"], n_top, "score").select("publication", "rank", "term", "n", "n_elsewhere", "score")


def event_vocabulary(
    articles: DataFrame, label_set: DataFrame, events: dict[str, tuple[str, str]], stop: list[str], n_top: int = 15
) -> DataFrame:
    """The most distinctive words of each listed outlet during events, against the same days a year earlier.

    ``events`` names the first and last day of each event. Returns event,
    publication, rank, term, n, score, baseline_n and baseline_score, the last
    null for words the outlet did not use a year earlier.
    """
    day = F.to_date(parse_published_at("date"))
    windows = [
        F.when(
            day.between(F.add_months(F.lit(first).cast("date"), -12 * back), F.add_months(F.lit(last).cast("date"), -12 * back)),
            F.struct(F.lit(name).alias("event"), F.lit(back).alias("years_back")),
        )
        for name, (first, last) in events.items()
        for back in (0, 1)
    ]
    listed = articles.join(bounded_broadcast(label_set.select("publication")), "publication", "left_semi")
    placed = listed.withColumn("windows", F.array_compact(F.array(*windows))).where(F.size("windows") > 0)
    words_in = cleaned_articles(placed, "windows").select(
        "publication", F.explode("windows").alias("w"), counted_words(F.col("clean_text"), stop).alias("terms")
    )
    counts = (
        words_in.select("w.event", "w.years_back", "publication", F.explode("terms").alias("term"))
        .groupBy("event", "years_back", "publication", "term")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    scored = distinctiveness(counts, ["event", "years_back"])
    top = top_terms(scored.where("years_back = 0"), ["event", "publication"], n_top, "score")
    before = scored.where("years_back = 1").select(
        "event", "publication", "term", F.col("n").alias("baseline_n"), F.col("score").alias("baseline_score")
    )
    return top.join(before, ["event", "publication", "term"], "left").select(
        "event", "publication", "rank", "term", "n", "score", F.coalesce("baseline_n", F.lit(0)).alias("baseline_n"), "baseline_score"
    )


def top_bigrams_per_source(articles: DataFrame, stop: list[str], n_top: int = 15) -> DataFrame:
    """(publication, rank, term, n): most frequent pairs of neighbouring counted words of each outlet."""
    rows = cleaned_articles(articles).where(F.col("publication").isNotNull())
    # Lambdas name no other column: Spark would work that column out again for every word.
    counted = F.transform(words(F.col("clean_text")), lambda w: F.when((F.length(w) >= 3) & ~w.isin(stop), w))
    marked = rows.select("publication", counted.alias("_words"))
    following = F.slice("_words", 2, F.size("_words"))
    pairs = F.zip_with("_words", following, lambda a, b: F.concat(a, F.lit(" "), b))
    counts = marked.select("publication", F.explode(pairs).alias("term")).where(F.col("term").isNotNull())
    counts = counts.groupBy("publication", "term").agg(F.count(F.lit(1)).alias("n"))
    return top_terms(counts, ["publication"], n_top).select("publication", "rank", "term", "n")


def title_word_stats(articles: DataFrame) -> DataFrame:
    """Per outlet: mean, exact quartiles, total and maximum of the words in cleaned titles."""
    rows = articles.where(F.col("publication").isNotNull())
    counted = distinct_articles(rows.select("idx", "publication", F.size(words(clean_text("title"))).alias("_n")))
    return counted.groupBy("publication").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.avg("_n").alias("mean_words"),
        *[F.percentile("_n", q).alias(f"{name}_words") for q, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))],
        F.sum("_n").cast("bigint").alias("total_words"),
        F.max("_n").alias("max_words"),
    )


def cloud_tokens(clean: F.Column, stop: list[str]) -> F.Column:
    """Word-cloud tokens: possessive 's removed; stopwords, digit-only and empty tokens dropped."""
    stripped = F.transform(words(clean), lambda t: F.regexp_replace(t, "'s$", ""))
    kept = F.filter(stripped, lambda t: (t != "") & ~t.rlike(r"^\p{Nd}+$"))
    return without_words(kept, stop)


def fold_plurals(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Where both w and w+'s' occur in a group, add the count of w+'s' to w and drop w+'s'.

    In a chain such as lo, los, loss all counts go to the first word, so the
    total of a group stays the same.
    """
    stem = F.regexp_replace("term", r"s+\z", "")
    family = Window.partitionBy(*group_cols, "_stem").orderBy("_ending")
    chains = (
        counts.withColumn("_stem", stem)
        .withColumn("_ending", F.length("term") - F.length("_stem"))
        .withColumn("_chain", F.col("_ending") - F.row_number().over(family))
    )
    return chains.groupBy(*group_cols, "_stem", "_chain").agg(
        F.min_by("term", "_ending").alias("term"), F.sum("n").alias("n")
    ).drop("_stem", "_chain")


def cloud_weights(rows: DataFrame, text_col: str, group_cols: list[str], stop: list[str], max_words: int = 150) -> DataFrame:
    """(group..., rank, term, n, weight) with weight = n / n of rank 1."""
    exploded = rows.select(*group_cols, F.explode(cloud_tokens(F.col(text_col), stop)).alias("term"))
    counts = exploded.groupBy(*group_cols, "term").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_terms(fold_plurals(counts, group_cols), group_cols, max_words)
    top = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()
    return ranked.withColumn("weight", F.col("n") / F.max("n").over(top)).select(
        *group_cols, "rank", "term", "n", "weight"
    )


def cloud_weights_per_source(articles: DataFrame, stop: list[str], max_words: int = 150) -> DataFrame:
    rows = cleaned_articles(articles).where(F.col("publication").isNotNull())
    return cloud_weights(rows, "clean_text", ["publication"], stop, max_words)


def cloud_weights_corpus(articles: DataFrame, stop: list[str], max_words: int = 150) -> DataFrame:
    rows = distinct_articles(articles.select("idx", "title")).select(clean_text("title").alias("clean_title"))
    return cloud_weights(rows, "clean_title", [], stop, max_words)
