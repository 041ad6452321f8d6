"""Part-two queries: splits, vectoriser features, naive Bayes and its evaluation.

The experiments classify articles by outlet. A label set names the outlets;
its articles with a body are cleaned, split 70/30 with stratification, and
vectorised with a vocabulary and idf learnt from the training part only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens import schema
from presslens.functions.text import analyser_tokens, bigrams, clean_text, without_words
from presslens.operators import evaluate, features, naive_bayes, relational, split
from presslens.plans.sql_parts import clean
from presslens.plans.words import stopword_list
from presslens.session import checkpoint, new_output_dir, settle, small_list
from presslens.sources import tables

MAIN_SET = "imbalanced"


def label_rows(spark: SparkSession, data_dir: str, set_name: str = MAIN_SET, text_column: str = "article") -> DataFrame:
    """(idx, publication, text) of a label set's articles carrying the text column."""
    return relational.filter_non_null_text(
        tables.articles(spark, data_dir), tables.label_set(spark, data_dir, set_name), text_column
    )


def label_ids(spark: SparkSession, data_dir: str, set_name: str = MAIN_SET) -> DataFrame:
    """(idx, publication) of the same articles, without moving their texts."""
    rows = tables.articles(spark, data_dir).where(F.col("article").isNotNull()).select("idx", "publication")
    return tables.distinct_articles(relational.in_label_set(rows, tables.label_set(spark, data_dir, set_name)).select("idx", "publication"))


def set_classes(spark: SparkSession, data_dir: str, set_name: str = MAIN_SET) -> list[str]:
    return small_list(tables.label_set(spark, data_dir, set_name), "publication")


def split_documents(
    spark: SparkSession,
    data_dir: str,
    set_name: str = MAIN_SET,
    text_column: str = "article",
    share: float = schema.TEST_SHARE,
    seed: int = schema.SEED,
) -> DataFrame:
    """(idx, publication, clean_text, part) of a label set, split stratified by outlet."""
    cleaned = label_rows(spark, data_dir, set_name, text_column).select("idx", "publication", clean_text("text").alias("clean_text"))
    rows = settle(cleaned, "label-set-texts")
    parts = split.stratified_split(rows.select("idx", "publication"), share, seed)
    return rows.join(parts.select("idx", "part"), "idx").select("idx", "publication", "clean_text", "part")


@dataclass
class TextModel:
    """A vectoriser fitted on the training part, applied to all documents."""

    docs: DataFrame  # idx, publication, clean_text, part
    labels: DataFrame  # idx, publication, part
    counts: DataFrame  # idx, part, term, count (all terms of all documents)
    vocab: DataFrame  # term, tf, df, column_index, idf
    n_train: int
    weights: DataFrame  # idx, term, column_index, idf, weight (train and test)

    def weights_of(self, part: str) -> DataFrame:
        """``weights`` of one part, whose documents are told by a column and not by a join with all their terms."""
        return features.tfidf(features.bag_of_words(self.counts.where(F.col("part") == part), self.vocab), self.vocab)

    def part(self, df: DataFrame, part: str) -> DataFrame:
        return df.join(self.labels.where(F.col("part") == part).select("idx"), "idx", "left_semi")


def fit_text_model(
    docs: DataFrame, stop: list[str], ngram: str = "1-1", max_features: int | None = schema.MAX_FEATURES, use_idf: bool = True,
    counts: DataFrame | None = None,
) -> TextModel:
    """Fit a vectoriser; ``counts`` are those of an earlier model with the same documents, stopwords and n-grams."""
    labels = checkpoint(docs.select("idx", "publication", "part"))
    if counts is None:
        counts = settle(features.term_counts(docs, stop, ngram, keep=("part",)), "term-counts")
    n_train = labels.where(F.col("part") == "train").count()
    vocab = features.vocabulary(counts.where(F.col("part") == "train"), max_features)
    vocab = features.with_idf(vocab, n_train) if use_idf else vocab.withColumn("idf", F.lit(1.0))
    vocab = checkpoint(vocab)
    bow = features.bag_of_words(counts, vocab)
    weights = features.tfidf(bow, vocab)
    return TextModel(docs, labels, counts, vocab, n_train, weights)


def text_model(
    spark: SparkSession, data_dir: str, ngram: str = "1-1", set_name: str = MAIN_SET, text_column: str = "article",
    use_stop: bool = True, max_features: int | None = schema.MAX_FEATURES, use_idf: bool = True,
) -> TextModel:
    stop = stopword_list(spark, data_dir, ("base", "extra")) if use_stop else []
    return fit_text_model(split_documents(spark, data_dir, set_name, text_column), stop, ngram, max_features, use_idf)


# Reference SQL of the split: md5 order inside each outlet, largest-remainder quotas.
SPLIT_CTES = """
     d AS (SELECT DISTINCT idx, publication, article FROM articles WHERE article IS NOT NULL
           AND publication IN (SELECT publication FROM label_sets WHERE set_name = 'imbalanced')),
     r AS (SELECT idx, publication, row_number() OVER (PARTITION BY publication ORDER BY md5('42:' || idx), idx) - 1 AS r FROM d),
     s AS (SELECT publication, count(*) AS n, floor(CAST(0.3 AS DOUBLE) * count(*)) AS base,
                  CAST(0.3 AS DOUBLE) * count(*) - floor(CAST(0.3 AS DOUBLE) * count(*)) AS rem FROM d GROUP BY publication),
     q AS (SELECT publication, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, publication)
                  <= (SELECT ceil(CAST(0.3 AS DOUBLE) * count(*)) FROM d) - (SELECT sum(base) FROM s) THEN 1 ELSE 0 END AS quota FROM s),
     sp AS (SELECT r.idx, r.publication, CASE WHEN r.r < q.quota THEN 'test' ELSE 'train' END AS part FROM r JOIN q USING (publication))"""

STOPS = "sw.words"
TOKENS_CTES = f"""
     sw AS (SELECT list(DISTINCT word) AS words FROM stopwords),
     tk AS (SELECT sp.idx, sp.publication, sp.part,
                   list_filter(regexp_extract_all({clean("d.article")}, '[\\p{{L}}\\p{{N}}_]{{2,}}'), lambda x: NOT list_contains({STOPS}, x)) AS toks
            FROM sp JOIN d USING (idx) CROSS JOIN sw),
     ct AS (SELECT idx, term, count(*) AS cnt FROM (SELECT idx, unnest(toks) AS term FROM tk) GROUP BY ALL),
     ntr AS (SELECT count(*) AS n FROM sp WHERE part = 'train'),
     st AS (SELECT term, sum(cnt) AS tf, count(*) AS df FROM ct WHERE idx IN (SELECT idx FROM sp WHERE part = 'train') GROUP BY term),
     voc AS (SELECT term, CAST(tf AS BIGINT) AS tf, df, CAST(row_number() OVER (ORDER BY tf DESC, term) - 1 AS INTEGER) AS column_index
             FROM st ORDER BY tf DESC, term LIMIT 20000),
     vi AS (SELECT voc.*, ln((1 + (SELECT n FROM ntr)) / (1 + df)) + 1 AS idf FROM voc),
     bw AS (SELECT ct.idx, ct.term, vi.column_index, CAST(ct.cnt AS INTEGER) AS count, vi.idf FROM ct JOIN vi USING (term)),
     tw AS (SELECT idx, term, column_index, idf, count * idf / sqrt(sum(count * idf * count * idf) OVER (PARTITION BY idx)) AS weight FROM bw)"""


def stratified_split(spark: SparkSession, data_dir: str, set_name: str = MAIN_SET) -> DataFrame:
    """Train/test assignment of a label set's articles, 30% test, stratified by outlet."""
    rows = label_ids(spark, data_dir, set_name)
    return split.stratified_split(rows, schema.TEST_SHARE, schema.SEED)


STRATIFIED_SPLIT_SQL = f"WITH {SPLIT_CTES} SELECT idx, publication, part FROM sp"


def random_split(spark: SparkSession, data_dir: str, set_name: str = MAIN_SET) -> DataFrame:
    """Train/test assignment with 30% test, ignoring the outlet."""
    rows = label_ids(spark, data_dir, set_name)
    return split.random_split(rows, schema.TEST_SHARE, schema.SEED)


RANDOM_SPLIT_SQL = f"""
WITH {SPLIT_CTES},
     rr AS (SELECT idx, publication, row_number() OVER (ORDER BY md5('42:' || idx), idx) - 1 AS r FROM d)
SELECT idx, publication, CASE WHEN r < (SELECT ceil(CAST(0.3 AS DOUBLE) * count(*)) FROM d) THEN 'test' ELSE 'train' END AS part FROM rr
"""


def _both_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return stratified_split(spark, data_dir).withColumn("split", F.lit("stratified")).unionByName(
        random_split(spark, data_dir).withColumn("split", F.lit("random"))
    )


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class shares in train and test for the stratified and the random split."""
    return split.split_balance(_both_splits(spark, data_dir), set_classes(spark, data_dir))


SPLIT_BALANCE_SQL = f"""
WITH {SPLIT_CTES},
     rr AS (SELECT idx, publication, CASE WHEN row_number() OVER (ORDER BY md5('42:' || idx), idx) - 1
                   < (SELECT ceil(CAST(0.3 AS DOUBLE) * count(*)) FROM d) THEN 'test' ELSE 'train' END AS part FROM d),
     a AS (SELECT 'stratified' AS split, part, publication FROM sp UNION ALL SELECT 'random', part, publication FROM rr),
     g AS (SELECT s.split, p.part, c.publication FROM (VALUES ('stratified'), ('random')) s(split),
           (VALUES ('train'), ('test')) p(part),
           (SELECT DISTINCT publication FROM label_sets WHERE set_name = 'imbalanced') c),
     n AS (SELECT g.split, g.part, g.publication, count(a.publication) AS n FROM g
           LEFT JOIN a ON a.split = g.split AND a.part = g.part AND a.publication = g.publication GROUP BY ALL)
SELECT split, part, publication, n, coalesce(n / nullif(sum(n) OVER (PARTITION BY split, part), 0), 0) AS share FROM n
"""


def split_discrepancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest train/test difference in class share for both splits."""
    return split.split_discrepancy(split_balance(spark, data_dir))


SPLIT_DISCREPANCY_SQL = f"""
WITH b AS ({SPLIT_BALANCE_SQL})
SELECT split, max(abs(coalesce(tr, 0) - coalesce(te, 0))) AS max_abs_diff FROM (
  SELECT split, publication, sum(share) FILTER (WHERE part = 'train') AS tr, sum(share) FILTER (WHERE part = 'test') AS te
  FROM b GROUP BY ALL) GROUP BY split
"""


def prepare_split(spark: SparkSession, data_dir: str, set_name: str = MAIN_SET, text_column: str = "article") -> DataFrame:
    """Cleaned, stratified train and test tables of a label set, written and read back."""
    out = new_output_dir(spark, "prepare_split")
    docs = split_documents(spark, data_dir, set_name, text_column)
    docs.write.partitionBy("part").parquet(out)
    return spark.read.parquet(out).select("idx", "publication", "clean_text", "part")


PREPARE_SPLIT_SQL = f"""
WITH {SPLIT_CTES}
SELECT sp.idx, sp.publication, {clean("d.article")} AS clean_text, sp.part FROM sp JOIN d USING (idx)
"""


def analyzer_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectoriser tokens of every body, with and without stopwords, by position."""
    stop = stopword_list(spark, data_dir, ("base", "extra"))
    rows = tables.distinct_texts(
        tables.articles(spark, data_dir).where(F.col("article").isNotNull()).select("idx", "article")
    )
    toks = rows.select("idx", analyser_tokens(clean_text("article")).alias("_t"))
    variants = F.array(
        F.struct(F.lit(False).alias("stop"), F.col("_t").alias("toks")),
        F.struct(F.lit(True).alias("stop"), without_words(F.col("_t"), stop).alias("toks")),
    )
    v = toks.select("idx", F.explode(variants).alias("v"))
    return v.select("idx", "v.stop", F.posexplode("v.toks").alias("_p", "token")).select(
        "idx", "stop", (F.col("_p") + 1).cast("int").alias("position"), "token"
    )


_ALL_TOKENS = f"""
     a AS (SELECT DISTINCT idx, article FROM articles WHERE article IS NOT NULL),
     t0 AS (SELECT idx, regexp_extract_all({clean("article")}, '[\\p{{L}}\\p{{N}}_]{{2,}}') AS toks FROM a),
     sw AS (SELECT list(DISTINCT word) AS words FROM stopwords),
     t1 AS (SELECT idx, list_filter(toks, lambda x: NOT list_contains({STOPS}, x)) AS toks FROM t0 CROSS JOIN sw)"""

ANALYZER_TOKENS_SQL = f"""
WITH {_ALL_TOKENS}
SELECT idx, false AS stop, CAST(generate_subscripts(toks, 1) AS INTEGER) AS position, unnest(toks) AS token FROM t0
UNION ALL
SELECT idx, true AS stop, CAST(generate_subscripts(toks, 1) AS INTEGER) AS position, unnest(toks) AS token FROM t1
"""


def analyzer_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacent token pairs after stopword removal, the bigrams of 1-2-gram features."""
    stop = stopword_list(spark, data_dir, ("base", "extra"))
    rows = tables.distinct_texts(
        tables.articles(spark, data_dir).where(F.col("article").isNotNull()).select("idx", "article")
    )
    toks = rows.select("idx", without_words(analyser_tokens(clean_text("article")), stop).alias("_tok"))
    # Exploding the expression, not a column made of it, keeps the texts from being cut into words several times.
    return toks.select("idx", F.posexplode(bigrams("_tok")).alias("_p", "bigram")).select(
        "idx", (F.col("_p") + 1).cast("int").alias("position"), "bigram"
    )


ANALYZER_BIGRAMS_SQL = f"""
WITH {_ALL_TOKENS},
     b AS (SELECT idx, list_transform(range(1, len(toks)), lambda i: toks[i] || ' ' || toks[i + 1]) AS bg FROM t1 WHERE len(toks) >= 2)
SELECT idx, CAST(generate_subscripts(bg, 1) AS INTEGER) AS position, unnest(bg) AS bigram FROM b
"""


def vocabulary_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20,000 terms of highest total count in the training texts, with df and column index."""
    return text_model(spark, data_dir).vocab.select("term", "tf", "df", "column_index")


VOCABULARY_TOP_TERMS_SQL = f"WITH {SPLIT_CTES},{TOKENS_CTES} SELECT term, tf, df, column_index FROM voc"


def bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document-term counts over the training vocabulary, train and test documents."""
    m = text_model(spark, data_dir)
    return features.bag_of_words(m.counts, m.vocab)


BAG_OF_WORDS_SQL = f"WITH {SPLIT_CTES},{TOKENS_CTES} SELECT idx, term, column_index, count FROM bw"


def bow_matrix_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, vocabulary, non-zeros, density and sparse versus dense bytes of the train matrix."""
    m = text_model(spark, data_dir)
    return features.matrix_stats(m.n_train, m.vocab, features.bag_of_words(m.counts.where(F.col("part") == "train"), m.vocab))


BOW_MATRIX_STATS_SQL = f"""
WITH {SPLIT_CTES},{TOKENS_CTES},
     z AS (SELECT count(*) AS nnz FROM bw WHERE idx IN (SELECT idx FROM sp WHERE part = 'train')),
     v AS (SELECT count(*) AS n_vocab FROM voc)
SELECT (SELECT n FROM ntr) AS n_docs, n_vocab, nnz, nnz / ((SELECT n FROM ntr) * n_vocab) AS density,
       1 - nnz / ((SELECT n FROM ntr) * n_vocab) AS sparsity, 12 * nnz + 4 * ((SELECT n FROM ntr) + 1) AS sparse_bytes,
       8 * (SELECT n FROM ntr) * n_vocab AS dense_bytes FROM z, v
"""


def _train_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    train = split_documents(spark, data_dir).where(F.col("part") == "train")
    return checkpoint(features.term_stats(features.term_counts(train, stopword_list(spark, data_dir, ("base", "extra")))))


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of training token occurrences covered by the top k terms for several caps."""
    return features.vocabulary_coverage(_train_stats(spark, data_dir), [5000, 10000, 20000, 30000, 50000])


def vocabulary_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term frequency at the 20,000-term cap and how many terms reach it."""
    return features.vocabulary_threshold(_train_stats(spark, data_dir), schema.MAX_FEATURES)


_UNCAPPED = f"""
     sr AS (SELECT term, tf, df, row_number() OVER (ORDER BY tf DESC, term) AS rk FROM st)"""

VOCABULARY_COVERAGE_SQL = f"""
WITH {SPLIT_CTES},{TOKENS_CTES},{_UNCAPPED},
     ks AS (SELECT unnest([5000, 10000, 20000, 30000, 50000]) AS k)
SELECT CAST(k AS INTEGER) AS k, (SELECT sum(tf) FROM sr WHERE rk <= k) / (SELECT sum(tf) FROM sr) AS coverage,
       (SELECT CAST(tf AS BIGINT) FROM sr WHERE rk = k) AS tf_at_k, (SELECT count(*) FROM sr) AS n_terms
FROM ks WHERE k <= (SELECT count(*) FROM sr)
"""

VOCABULARY_THRESHOLD_SQL = f"""
WITH {SPLIT_CTES},{TOKENS_CTES},{_UNCAPPED},
     th AS (SELECT coalesce((SELECT tf FROM sr WHERE rk = 20000), (SELECT min(tf) FROM sr)) AS t)
SELECT CAST(t AS BIGINT) AS threshold, (SELECT count(*) FROM sr WHERE tf >= t) AS n_at_or_above,
       (SELECT count(*) FROM sr) AS n_terms FROM th
"""


def rare_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and share of training terms with document frequency at most 1 and at most 5."""
    return features.rare_terms(_train_stats(spark, data_dir))


RARE_TERMS_SQL = f"""
WITH {SPLIT_CTES},{TOKENS_CTES}
SELECT count(*) AS n_terms, count(*) FILTER (WHERE df <= 1) AS n_df_le1, count(*) FILTER (WHERE df <= 1) / count(*) AS share_df_le1,
       count(*) FILTER (WHERE df <= 5) AS n_df_le5, count(*) FILTER (WHERE df <= 5) / count(*) AS share_df_le5 FROM st
"""


def vocabulary_by_min_df(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary size for minimum document frequencies 1, 2, 5 and 10."""
    return features.vocabulary_by_min_df(_train_stats(spark, data_dir), [1, 2, 5, 10])


VOCABULARY_BY_MIN_DF_SQL = f"""
WITH {SPLIT_CTES},{TOKENS_CTES}
SELECT CAST(m AS INTEGER) AS min_df, (SELECT count(*) FROM st WHERE df >= m) AS n_terms FROM (SELECT unnest([1, 2, 5, 10]) AS m)
"""


def top_counts_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent vocabulary terms of each document."""
    m = text_model(spark, data_dir)
    return features.top_per_document(features.bag_of_words(m.counts, m.vocab), "count", 10)


TOP_COUNTS_PER_DOCUMENT_SQL = f"""
WITH {SPLIT_CTES},{TOKENS_CTES}
SELECT * FROM (SELECT idx, CAST(row_number() OVER (PARTITION BY idx ORDER BY count DESC, term) AS INTEGER) AS rank, term, count FROM bw)
WHERE rank <= 10
"""


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weights of the training documents."""
    m = text_model(spark, data_dir)
    return m.weights_of("train").select("idx", "term", "idf", "weight")


TFIDF_WEIGHTS_SQL = f"""
WITH {SPLIT_CTES},{TOKENS_CTES}
SELECT idx, term, idf, weight FROM tw WHERE idx IN (SELECT idx FROM sp WHERE part = 'train') AND weight > 0
"""


def tfidf_transform_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weights of the test documents with the training vocabulary and idf."""
    m = text_model(spark, data_dir)
    return m.weights_of("test").select("idx", "term", "weight")


TFIDF_TRANSFORM_TEST_SQL = f"""
WITH {SPLIT_CTES},{TOKENS_CTES}
SELECT idx, term, weight FROM tw WHERE idx IN (SELECT idx FROM sp WHERE part = 'test') AND weight > 0
"""


def tf_l2_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term-frequency weights without idf, L2-normalised per document."""
    m = text_model(spark, data_dir)
    return features.tf_l2(features.bag_of_words(m.counts, m.vocab)).select("idx", "term", "weight")


TF_L2_WEIGHTS_SQL = f"""
WITH {SPLIT_CTES},{TOKENS_CTES}
SELECT idx, term, count / sqrt(sum(count * count) OVER (PARTITION BY idx)) AS weight FROM bw
"""


def top_tfidf_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten terms of highest TF-IDF weight in each training document."""
    m = text_model(spark, data_dir)
    return features.top_per_document(m.weights_of("train"), "weight", 10)


TOP_TFIDF_PER_DOCUMENT_SQL = f"""
WITH {SPLIT_CTES},{TOKENS_CTES}
SELECT * FROM (SELECT idx, CAST(row_number() OVER (PARTITION BY idx ORDER BY weight DESC, term) AS INTEGER) AS rank, term, weight
               FROM tw WHERE idx IN (SELECT idx FROM sp WHERE part = 'train')) WHERE rank <= 10
"""


@dataclass
class NaiveBayesRun:
    model: TextModel
    prior: DataFrame
    loglik: DataFrame
    predictions: DataFrame
    classes: list[str]


def naive_bayes_run(m: TextModel, alpha: float, classes: list[str] | None = None) -> NaiveBayesRun:
    train_docs = m.labels.where(F.col("part") == "train").select("idx", "publication")
    test_docs = m.labels.where(F.col("part") == "test").select("idx", "publication")
    prior = naive_bayes.priors(train_docs)
    present = small_list(prior, "publication")
    sums = naive_bayes.class_term_sums(m.weights_of("train"), train_docs)
    loglik = naive_bayes.log_likelihoods(sums, m.vocab, present, alpha)
    pred = naive_bayes.predict(m.weights_of("test"), test_docs, prior, loglik)
    return NaiveBayesRun(m, prior, loglik, pred, classes or present)


def base_naive_bayes(spark: SparkSession, data_dir: str) -> NaiveBayesRun:
    return naive_bayes_run(text_model(spark, data_dir), 1.0, set_classes(spark, data_dir))


def nb_model_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsmoothed class priors of naive Bayes on the training part."""
    return base_naive_bayes(spark, data_dir).prior


NB_MODEL_PRIORS_SQL = f"""
WITH {SPLIT_CTES}
SELECT publication, count(*) AS n_docs, ln(count(*) / sum(count(*)) OVER ()) AS log_prior FROM sp WHERE part = 'train' GROUP BY publication
"""

NB_CTES = f"""
     cls AS (SELECT DISTINCT publication FROM sp WHERE part = 'train'),
     sm AS (SELECT sp.publication, tw.term, sum(tw.weight) AS s FROM tw JOIN sp USING (idx) WHERE sp.part = 'train' GROUP BY ALL),
     gr AS (SELECT cls.publication, voc.term, coalesce(sm.s, 0) AS s FROM cls CROSS JOIN voc
            LEFT JOIN sm ON sm.publication = cls.publication AND sm.term = voc.term),
     ll AS (SELECT publication, term, ln((s + 1.0) / (sum(s) OVER (PARTITION BY publication) + 1.0 * count(*) OVER (PARTITION BY publication))) AS log_theta FROM gr),
     pr AS (SELECT publication, ln(count(*) / sum(count(*)) OVER ()) AS log_prior FROM sp WHERE part = 'train' GROUP BY publication),
     sc AS (SELECT tw.idx, ll.publication AS cls, sum(tw.weight * ll.log_theta) AS s FROM tw JOIN ll USING (term)
            WHERE tw.idx IN (SELECT idx FROM sp WHERE part = 'test') GROUP BY ALL),
     bt AS (SELECT idx, arg_min(cls, (-(s + log_prior), cls)) AS predicted FROM sc JOIN pr ON pr.publication = sc.cls GROUP BY idx),
     fb AS (SELECT arg_min(publication, (-log_prior, publication)) AS p FROM pr),
     np AS (SELECT sp.idx, sp.publication, coalesce(bt.predicted, (SELECT p FROM fb)) AS predicted
            FROM sp LEFT JOIN bt USING (idx) WHERE sp.part = 'test')"""


def nb_model_loglik(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class term log-probabilities of naive Bayes with alpha 1.0."""
    return base_naive_bayes(spark, data_dir).loglik


NB_MODEL_LOGLIK_SQL = f"WITH {SPLIT_CTES},{TOKENS_CTES},{NB_CTES} SELECT publication, term, log_theta FROM ll"


def nb_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted outlet of each test article by the base naive Bayes model."""
    return base_naive_bayes(spark, data_dir).predictions


NB_PREDICTIONS_SQL = f"WITH {SPLIT_CTES},{TOKENS_CTES},{NB_CTES} SELECT idx, publication, predicted FROM np"


def confusion_matrix_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test articles by true and predicted outlet on the full grid of the label set."""
    run = base_naive_bayes(spark, data_dir)
    return evaluate.confusion(run.predictions, run.classes)


CONFUSION_MATRIX_NB_SQL = f"""
WITH {SPLIT_CTES},{TOKENS_CTES},{NB_CTES},
     lc AS (SELECT DISTINCT publication FROM label_sets WHERE set_name = 'imbalanced')
SELECT a.publication, b.publication AS predicted,
       (SELECT count(*) FROM np WHERE np.publication = a.publication AND np.predicted = b.publication) AS n
FROM lc a CROSS JOIN lc b
"""


def class_report_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per outlet with accuracy, macro and weighted averages."""
    return evaluate.class_report(confusion_matrix_nb(spark, data_dir))


def majority_baseline(spark: SparkSession, data_dir: str, set_name: str = MAIN_SET) -> DataFrame:
    """Accuracy of always predicting the largest outlet of the test part."""
    test = stratified_split(spark, data_dir, set_name).where(F.col("part") == "test")
    return evaluate.majority(test).select(F.lit(set_name).alias("set_name"), "majority", "n_test", "baseline")


MAJORITY_BASELINE_SQL = f"""
WITH {SPLIT_CTES},
     c AS (SELECT publication, count(*) AS n FROM sp WHERE part = 'test' GROUP BY publication)
SELECT 'imbalanced' AS set_name, arg_min(publication, (-n, publication)) AS majority, sum(n)::BIGINT AS n_test,
       max(n) / sum(n) AS baseline FROM c
"""


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of naive Bayes on test articles that also stand in the training part, and on the others."""
    run = base_naive_bayes(spark, data_dir)
    source = tables.distinct_articles(tables.articles(spark, data_dir).select("idx", "article_idx"))
    leaked = split.leaked_rows(run.model.docs.join(source, "idx"))
    right = F.col("predicted") == F.col("publication")
    subset = F.explode(F.array(F.lit("all"), F.when(F.col("leaked"), "leaked").otherwise("clean"))).alias("subset")
    found = run.predictions.join(leaked, "idx").select(right.cast("int").alias("right"), subset)
    names = spark.range(3).select(F.element_at(F.array(*map(F.lit, ("all", "leaked", "clean"))), (F.col("id") + 1).cast("int")).alias("subset"))
    return names.join(found, "subset", "left").groupBy("subset").agg(F.count("right").alias("n_test"), F.avg("right").alias("accuracy"))


SPLIT_LEAKAGE_SQL = f"""
WITH {SPLIT_CTES},{TOKENS_CTES},{NB_CTES},
     x AS (SELECT sp.idx, sp.part, a.article_idx, {clean("a.article")} AS c FROM sp JOIN (SELECT DISTINCT idx, article_idx, article FROM articles) a USING (idx)),
     l AS (SELECT idx, article_idx IN (SELECT article_idx FROM x WHERE part = 'train') OR c IN (SELECT c FROM x WHERE part = 'train') AS leaked
           FROM x WHERE part = 'test'),
     y AS (SELECT CAST(predicted = publication AS INTEGER) AS ok, leaked FROM np JOIN l USING (idx))
SELECT 'all' AS subset, count(*) AS n_test, avg(ok) AS accuracy FROM y
UNION ALL SELECT 'leaked', count(*), avg(ok) FROM y WHERE leaked
UNION ALL SELECT 'clean', count(*), avg(ok) FROM y WHERE NOT leaked
"""
