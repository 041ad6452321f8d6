"""Queries about the words of the corpus, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens.operators import agenda, lexicon
from presslens.plans.sql_parts import DISTINCT_ARTICLES, clean, parsed, word_count
from presslens.session import small_list
from presslens.sources import tables


def stopword_list(spark: SparkSession, data_dir: str, lists: tuple[str, ...] = ("base",)) -> list[str]:
    """Words of the named stopword lists (a fixed, small table)."""
    return small_list(tables.stopwords(spark, data_dir).where(F.col("list_name").isin(list(lists))), "word")


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bodies and titles normalised for word statistics."""
    return lexicon.clean_texts(tables.articles(spark, data_dir))


CLEAN_TEXT_SQL = f"""
SELECT idx, {clean("article")} AS clean_text, {clean("title")} AS clean_title FROM ({DISTINCT_ARTICLES})
"""


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words in each article's cleaned body."""
    return lexicon.word_counts(tables.articles(spark, data_dir))


WORD_COUNTS_SQL = f"""
SELECT idx, publication, CAST({word_count(clean("article"))} AS INTEGER) AS word_count FROM ({DISTINCT_ARTICLES})
"""

_WC = f"(SELECT idx, publication, {word_count(clean('article'))} AS wc FROM ({DISTINCT_ARTICLES}) WHERE publication IS NOT NULL)"


def word_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median, total and maximum article length in words per outlet."""
    return lexicon.word_stats(tables.articles(spark, data_dir))


WORD_STATS_SQL = f"""
SELECT publication, count(*) AS n_articles, avg(wc) AS mean_words, quantile_cont(wc, 0.5) AS median_words,
       CAST(sum(wc) AS BIGINT) AS total_words, CAST(max(wc) AS INTEGER) AS max_words
FROM {_WC} GROUP BY publication
"""


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and 1.5-IQR whiskers of article length per outlet."""
    return lexicon.boxplot_stats(tables.articles(spark, data_dir))


BOXPLOT_STATS_SQL = f"""
WITH w AS {_WC},
     q AS (SELECT publication, quantile_cont(wc, 0.25) AS q1, quantile_cont(wc, 0.5) AS median,
                  quantile_cont(wc, 0.75) AS q3 FROM w GROUP BY publication),
     f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.publication, f.q1, f.median, f.q3,
       min(wc) FILTER (WHERE wc >= lo AND wc <= hi)::DOUBLE AS whisker_low,
       max(wc) FILTER (WHERE wc >= lo AND wc <= hi)::DOUBLE AS whisker_high,
       count(*) FILTER (WHERE wc < lo OR wc > hi) AS n_outliers
FROM f JOIN w USING (publication) GROUP BY f.publication, f.q1, f.median, f.q3
"""


def approx_word_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of word counts per outlet, from mergeable sketches."""
    return lexicon.approx_word_count_quantiles(tables.articles(spark, data_dir))


def tokens_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted words of each body: base stopwords and words of two characters or fewer removed."""
    return lexicon.tokens_filtered(tables.articles(spark, data_dir), stopword_list(spark, data_dir))


_TOKENS = f"""
     d AS ({DISTINCT_ARTICLES}),
     t AS (SELECT idx, publication, unnest(string_split({clean("article")}, ' ')) AS term FROM d),
     k AS (SELECT * FROM t WHERE length(term) >= 3
           AND term NOT IN (SELECT word FROM stopwords WHERE list_name = 'base'))"""

TOKENS_FILTERED_SQL = f"""
WITH {_TOKENS}
SELECT idx, term, CAST(count(*) AS INTEGER) AS n FROM k GROUP BY idx, term
"""


def top_words_per_source(spark: SparkSession, data_dir: str, n_top: int = 15) -> DataFrame:
    """The fifteen most frequent counted words of each outlet."""
    return lexicon.top_words_per_source(tables.articles(spark, data_dir), stopword_list(spark, data_dir), n_top)


TOP_WORDS_PER_SOURCE_SQL = f"""
WITH {_TOKENS},
     c AS (SELECT publication, term, count(*) AS n FROM k WHERE publication IS NOT NULL GROUP BY ALL),
     r AS (SELECT publication, CAST(row_number() OVER (PARTITION BY publication ORDER BY n DESC, term) AS INTEGER) AS rank,
                  term, n FROM c)
SELECT * FROM r WHERE rank <= 15
"""


def cloud_weights_per_source(spark: SparkSession, data_dir: str, max_words: int = 150) -> DataFrame:
    """Word-cloud weights of each outlet's cleaned bodies."""
    return lexicon.cloud_weights_per_source(tables.articles(spark, data_dir), stopword_list(spark, data_dir), max_words)


def _cloud_sql(text_col: str, group: str, lists: str, where: str, keep_group: bool) -> str:
    out = "grp AS publication, " if keep_group else ""
    return f"""
WITH d AS ({DISTINCT_ARTICLES}),
     w AS (SELECT {group} AS grp, unnest(string_split({clean(text_col)}, ' ')) AS w FROM d
           WHERE {where} {clean(text_col)} <> ''),
     t AS (SELECT grp, regexp_replace(w, '''s$', '') AS term FROM w),
     k AS (SELECT * FROM t WHERE term <> '' AND NOT regexp_full_match(term, '\\p{{Nd}}+')
           AND term NOT IN (SELECT word FROM stopwords WHERE list_name IN ({lists}))),
     c AS (SELECT grp, term, count(*) AS n FROM k GROUP BY ALL),
     m AS (SELECT c.grp, c.term, c.n + coalesce(p.n, 0) AS n FROM c
           LEFT JOIN c p ON p.grp = c.grp AND p.term = c.term || 's'
           WHERE NOT EXISTS (SELECT 1 FROM c b WHERE b.grp = c.grp AND c.term = b.term || 's')),
     r AS (SELECT *, CAST(row_number() OVER (PARTITION BY grp ORDER BY n DESC, term) AS INTEGER) AS rank FROM m)
SELECT {out}rank, term, n, n / max(n) OVER (PARTITION BY grp) AS weight FROM r WHERE rank <= 150
"""


CLOUD_WEIGHTS_PER_SOURCE_SQL = _cloud_sql("article", "publication", "'base'", "publication IS NOT NULL AND", True)


def cloud_weights_corpus(spark: SparkSession, data_dir: str, max_words: int = 150) -> DataFrame:
    """Word-cloud weights over all titles with the extended stopword list."""
    stop = stopword_list(spark, data_dir, ("base", "extra"))
    return lexicon.cloud_weights_corpus(tables.articles(spark, data_dir), stop, max_words)


CLOUD_WEIGHTS_CORPUS_SQL = _cloud_sql("title", "1", "'base', 'extra'", "", False)


def top_bigrams_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen most frequent word pairs of each outlet, free of stopwords."""
    return lexicon.top_bigrams_per_source(tables.articles(spark, data_dir), stopword_list(spark, data_dir))


TOP_BIGRAMS_PER_SOURCE_SQL = f"""
WITH w AS (SELECT publication, string_split({clean("article")}, ' ') AS ws FROM ({DISTINCT_ARTICLES}) WHERE publication IS NOT NULL),
     p AS (SELECT publication, unnest(ws) AS a, unnest(ws[2:]) AS b FROM w),
     s AS (SELECT word FROM stopwords WHERE list_name = 'base'),
     c AS (SELECT publication, a || ' ' || b AS term, count(*) AS n FROM p
           WHERE length(a) > 2 AND length(b) > 2 AND a NOT IN (FROM s) AND b NOT IN (FROM s) GROUP BY ALL),
     r AS (SELECT publication, CAST(row_number() OVER (PARTITION BY publication ORDER BY n DESC, term) AS INTEGER) AS rank, term, n FROM c)
SELECT * FROM r WHERE rank <= 15
"""


def title_word_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title length in words per outlet."""
    return lexicon.title_word_stats(tables.articles(spark, data_dir))


TITLE_WORD_STATS_SQL = f"""
SELECT publication, count(*) AS n_articles, avg(n) AS mean_words, quantile_cont(n, 0.25) AS q1_words, quantile_cont(n, 0.5) AS median_words,
       quantile_cont(n, 0.75) AS q3_words, CAST(sum(n) AS BIGINT) AS total_words, CAST(max(n) AS INTEGER) AS max_words
FROM (SELECT publication, {word_count(clean("title"))} AS n FROM ({DISTINCT_ARTICLES}) WHERE publication IS NOT NULL)
GROUP BY publication
"""


def distinctive_words_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen words that set each outlet apart from all others."""
    return lexicon.distinctive_words_per_source(tables.articles(spark, data_dir), stopword_list(spark, data_dir))


DISTINCTIVE_WORDS_PER_SOURCE_SQL = f"""
WITH {_TOKENS},
     c AS (SELECT publication, term, count(*) AS n FROM k WHERE publication IS NOT NULL GROUP BY ALL),
     z AS (SELECT publication, sum(n) AS here, (SELECT sum(n) FROM c) - sum(n) AS others FROM c GROUP BY publication),
     e AS (SELECT term, sum(n) AS n_all FROM c GROUP BY term),
     s AS (SELECT publication, term, n, CAST(n_all - n AS BIGINT) AS n_elsewhere,
                  n / here * ln((n / here) / ((n_all - n + 1) / (others + 1))) AS score FROM c JOIN z USING (publication) JOIN e USING (term)),
     r AS (SELECT publication, CAST(row_number() OVER (PARTITION BY publication ORDER BY score DESC, term) AS INTEGER) AS rank,
                  term, n, n_elsewhere, score FROM s)
SELECT * FROM r WHERE rank <= 15
"""

# First and last day of events whose coverage is compared with the year before.
EVENTS = {"elections": ("2018-10-01", "2018-11-30"), "pandemic": ("2020-01-01", "2020-03-31")}


def event_vocabulary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each panel outlet's most distinctive words during major events and a year earlier."""
    panel = tables.label_set(spark, data_dir, "mention_panel")
    return lexicon.event_vocabulary(tables.articles(spark, data_dir), panel, EVENTS, stopword_list(spark, data_dir))


EVENT_VOCABULARY_REPORT_SQL = f"""
WITH {_TOKENS},
     v(event, back, lo, hi) AS (VALUES
       ('elections', 0, DATE '2018-10-01', DATE '2018-11-30'), ('elections', 1, DATE '2017-10-01', DATE '2017-11-30'),
       ('pandemic', 0, DATE '2020-01-01', DATE '2020-03-31'), ('pandemic', 1, DATE '2019-01-01', DATE '2019-03-31')),
     w AS (SELECT v.event, v.back, d.idx FROM d JOIN v ON CAST({parsed("d.date")} AS DATE) BETWEEN v.lo AND v.hi
           WHERE publication IN (SELECT publication FROM label_sets WHERE set_name = 'mention_panel')),
     c AS (SELECT event, back, publication, term, count(*) AS n FROM k JOIN w USING (idx) GROUP BY ALL),
     s AS (SELECT *, sum(n) OVER (PARTITION BY event, back, publication) AS here, sum(n) OVER (PARTITION BY event, back) AS total,
                  sum(n) OVER (PARTITION BY event, back, term) AS n_all FROM c),
     x AS (SELECT event, back, publication, term, n, n / here * ln((n / here) / ((n_all - n + 1) / (total - here + 1))) AS score FROM s),
     r AS (SELECT *, CAST(row_number() OVER (PARTITION BY event, publication ORDER BY score DESC, term) AS INTEGER) AS rank FROM x WHERE back = 0)
SELECT r.event, r.publication, r.rank, r.term, r.n, r.score, coalesce(b.n, 0) AS baseline_n, b.score AS baseline_score
FROM r LEFT JOIN x b ON b.back = 1 AND b.event = r.event AND b.publication = r.publication AND b.term = r.term
WHERE r.rank <= 15
"""


_MONTHLY = f"""
     sw AS (SELECT list(word) AS words FROM stopwords WHERE list_name = 'base'),
     w AS (SELECT publication, CAST(date_trunc('month', {parsed()}) AS DATE) AS year_month,
                  unnest(list_filter(string_split({clean("article")}, ' '), lambda x: length(x) >= 3 AND NOT list_contains(words, x))) AS term
           FROM ({DISTINCT_ARTICLES}) CROSS JOIN sw WHERE publication IS NOT NULL AND {parsed()} IS NOT NULL),
     n AS (SELECT publication, year_month, term, count(*) AS n FROM w GROUP BY ALL),
     s AS (SELECT *, n / sum(n) OVER (PARTITION BY publication, year_month) AS p,
                  CAST(sum(n) OVER (PARTITION BY publication, year_month) AS BIGINT) AS n_words FROM n)"""


def agenda_by_month(spark: SparkSession, data_dir: str, n_top: int = 15) -> DataFrame:
    """The leading words of each outlet in every month, with their rank the month before."""
    return agenda.agenda_by_month(tables.articles(spark, data_dir), stopword_list(spark, data_dir), n_top)


AGENDA_BY_MONTH_SQL = f"""
WITH {_MONTHLY},
     r AS (SELECT *, row_number() OVER (PARTITION BY publication, year_month ORDER BY n DESC, term) AS rank FROM s)
SELECT r.publication, r.year_month, CAST(r.rank AS INTEGER) AS rank, r.term, r.n, r.p AS share, b.rank AS previous_rank
FROM r LEFT JOIN r b ON b.publication = r.publication AND b.term = r.term AND b.year_month = r.year_month - INTERVAL 1 MONTH
WHERE r.rank <= 15
"""


def vocabulary_distance_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far apart the word use of every two outlets is, month by month."""
    return agenda.vocabulary_distance(tables.articles(spark, data_dir), stopword_list(spark, data_dir))


VOCABULARY_DISTANCE_BY_MONTH_SQL = f"""
WITH {_MONTHLY},
     o AS (SELECT DISTINCT publication, year_month, n_words FROM s),
     g AS (SELECT a.year_month, a.publication AS publication_a, b.publication AS publication_b, a.n_words AS n_words_a, b.n_words AS n_words_b
           FROM o a JOIN o b ON a.year_month = b.year_month AND a.publication < b.publication),
     t AS (SELECT g.*, s.term, max(CASE WHEN s.publication = publication_a THEN p ELSE 0 END) AS p, max(CASE WHEN s.publication = publication_b THEN p ELSE 0 END) AS q
           FROM g JOIN s ON s.year_month = g.year_month AND s.publication IN (publication_a, publication_b) GROUP BY ALL)
SELECT year_month, publication_a, publication_b, n_words_a, n_words_b,
       greatest(0, sum(CASE WHEN p > 0 THEN p * log2(2 * p / (p + q)) ELSE 0 END + CASE WHEN q > 0 THEN q * log2(2 * q / (p + q)) ELSE 0 END) / 2) AS distance
FROM t GROUP BY ALL
"""
