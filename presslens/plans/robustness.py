"""Does an outlet classifier hold up: on later articles, and among articles on one subject?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens import schema
from presslens.functions.text import clean_text
from presslens.operators import evaluate, features, grouped_classifier, lexicon, split, text_classifier
from presslens.plans.sql_parts import clean
from presslens.plans.words import stopword_list
from presslens.session import checkpoint, new_output_dir
from presslens.sources import tables

# Articles that arrived before this moment train the model, later ones are scored.
CUT_OFF = "2019-01-01 00:00:00"
ALPHA = 0.5
NGRAM = "1-2"
# Articles an outlet needs in a section, so that each has some to test.
MIN_SECTION_ARTICLES = 4


def arrived(spark: SparkSession, data_dir: str, late: bool, cut_off: str = CUT_OFF) -> DataFrame:
    """Article rows as delivered, before the cut-off or from then on."""
    rows = tables.articles(spark, data_dir)
    moment = F.lit(cut_off).cast("timestamp")
    return rows.where(F.col("ingested_at") >= moment if late else F.col("ingested_at") < moment)


def _documents(rows: DataFrame, *extra: str) -> DataFrame:
    found = tables.distinct_texts(rows.where(F.col("article").isNotNull()).select("idx", "publication", "article", *extra))
    return found.select("idx", "publication", clean_text("article").alias("clean_text"), *extra)


def save_past_model(spark: SparkSession, data_dir: str, model_dir: str, cut_off: str = CUT_OFF) -> None:
    """Fit a classifier of all outlets on the articles that arrived before the cut-off, and save it."""
    past = arrived(spark, data_dir, False, cut_off).where(F.col("publication").isNotNull())
    stop = stopword_list(spark, data_dir, ("base", "extra"))
    text_classifier.fit(checkpoint(_documents(past)), stop, NGRAM, ALPHA).save(model_dir)


def model_drift_by_month(spark: SparkSession, data_dir: str, cut_off: str = CUT_OFF) -> DataFrame:
    """How well a model of the past names the outlets of later articles, by month of arrival."""
    model_dir = new_output_dir(spark, "past-model")
    save_past_model(spark, data_dir, model_dir, cut_off)
    later = arrived(spark, data_dir, True, cut_off).where(F.col("publication").isNotNull())
    docs = checkpoint(_documents(later, "ingested_at"))
    months = docs.select("idx", F.trunc("ingested_at", "month").alias("month"))
    told = text_classifier.load(spark, model_dir).predict(docs).join(months, "idx")
    return evaluate.scores_by(told, ["month"]).select(
        "month", F.col("n").alias("n_articles"), "accuracy", "macro_f1", "majority_share"
    )


# The model of the past and its predictions for later articles.
PAST_MODEL_CTES = f"""
     a AS (SELECT DISTINCT idx, publication, article, ingested_at FROM articles WHERE article IS NOT NULL),
     sw AS (SELECT list(DISTINCT word) AS words FROM stopwords),
     t1 AS (SELECT idx, publication, ingested_at, ingested_at < TIMESTAMP '{CUT_OFF}' AS past,
                   list_filter(regexp_extract_all({clean("article")}, '[\\p{{L}}\\p{{N}}_]{{2,}}'), lambda x: NOT list_contains(words, x)) AS toks
            FROM a CROSS JOIN sw),
     tr AS (SELECT idx, publication FROM t1 WHERE past AND publication IS NOT NULL),
     tm AS (SELECT idx, unnest(toks || list_transform(range(1, len(toks)), lambda i: toks[i] || ' ' || toks[i + 1])) AS term FROM t1),
     ct AS (SELECT idx, term, count(*) AS cnt FROM tm GROUP BY ALL),
     voc AS (SELECT term, count(*) AS df FROM ct JOIN tr USING (idx) GROUP BY term ORDER BY sum(cnt) DESC, term LIMIT 20000),
     vi AS (SELECT term, ln((1 + (SELECT count(*) FROM tr)) / (1 + df)) + 1 AS idf FROM voc),
     tw AS (SELECT idx, term, cnt * idf / sqrt(sum(cnt * idf * cnt * idf) OVER (PARTITION BY idx)) AS weight FROM ct JOIN vi USING (term)),
     sm AS (SELECT publication, term, sum(weight) AS s FROM tw JOIN tr USING (idx) GROUP BY ALL),
     gr AS (SELECT c.publication, voc.term, coalesce(s, 0) AS s FROM (SELECT DISTINCT publication FROM tr) c CROSS JOIN voc
            LEFT JOIN sm ON sm.publication = c.publication AND sm.term = voc.term),
     ll AS (SELECT publication, term, ln((s + {ALPHA}) / (sum(s) OVER p + {ALPHA} * count(*) OVER p)) AS log_theta FROM gr WINDOW p AS (PARTITION BY publication)),
     pr AS (SELECT publication, ln(count(*) / sum(count(*)) OVER ()) AS log_prior FROM tr GROUP BY publication),
     sc AS (SELECT tw.idx, ll.publication AS cls, sum(tw.weight * ll.log_theta) AS s FROM tw JOIN ll USING (term)
            WHERE tw.idx IN (SELECT idx FROM t1 WHERE NOT past) GROUP BY ALL),
     bt AS (SELECT idx, arg_min(cls, (-(s + log_prior), cls)) AS predicted FROM sc JOIN pr ON pr.publication = sc.cls GROUP BY idx),
     told AS (SELECT t1.idx, t1.publication, t1.ingested_at,
                     coalesce(predicted, (SELECT arg_min(publication, (-log_prior, publication)) FROM pr)) AS predicted
              FROM t1 LEFT JOIN bt USING (idx) WHERE NOT past)"""

SCORED_ARTICLES_SQL = f"WITH {PAST_MODEL_CTES} SELECT idx, publication, predicted FROM told"

MODEL_DRIFT_BY_MONTH_SQL = f"""
WITH {PAST_MODEL_CTES},
     m AS (SELECT CAST(date_trunc('month', ingested_at) AS DATE) AS month, publication, predicted FROM told WHERE publication IS NOT NULL),
     c AS (SELECT month, publication AS cls FROM m UNION SELECT month, predicted FROM m),
     f AS (SELECT c.month, c.cls, 2 * count(*) FILTER (WHERE publication = cls AND predicted = cls)
                  / (count(*) FILTER (WHERE publication = cls) + count(*) FILTER (WHERE predicted = cls)) AS f1,
                  count(*) FILTER (WHERE publication = cls) AS support
           FROM c JOIN m USING (month) GROUP BY ALL)
SELECT month, (SELECT count(*) FROM m WHERE m.month = f.month) AS n_articles,
       (SELECT avg(CAST(publication = predicted AS INTEGER)) FROM m WHERE m.month = f.month) AS accuracy,
       avg(f1) AS macro_f1, max(support) / sum(support) AS majority_share
FROM f GROUP BY month
"""


def section_rows(articles: DataFrame, min_articles: int = MIN_SECTION_ARTICLES) -> DataFrame:
    """(section, idx, publication, clean_text) of the sections in which at least two outlets have enough articles."""
    section = F.lower(F.trim("section"))
    known = articles.where(F.col("publication").isNotNull() & (section != "")).withColumn("section", section)
    docs = checkpoint(_documents(known, "section"))
    sizes = docs.groupBy("section", "publication").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_articles)
    shared = sizes.groupBy("section").agg(F.count(F.lit(1)).alias("n_outlets")).where("n_outlets > 1")
    kept = sizes.join(shared, "section").select("section", "publication")
    return docs.join(F.broadcast(kept), ["section", "publication"]).select("section", "idx", "publication", "clean_text")


def section_classification(spark: SparkSession, data_dir: str, n_telling: int = 15) -> DataFrame:
    """Scores of telling outlets apart inside each section, where the subject gives less away.

    The most telling terms of every section and outlet are written to the work folder.
    """
    stop = stopword_list(spark, data_dir, ("base", "extra"))
    docs = section_rows(tables.articles(spark, data_dir))
    parts = checkpoint(split.stratified_split(docs, schema.TEST_SHARE, schema.SEED, within=("section",)))
    texts = docs.select("idx", "clean_text").join(parts, "idx")
    counts = features.term_counts(texts, stop, NGRAM, keep=("section", "publication", "part"))
    told, sums = grouped_classifier.fit_and_predict(counts, parts, "section", ALPHA, schema.MAX_FEATURES)
    telling = lexicon.distinctiveness(sums.withColumnRenamed("s", "n"), ["section"])
    lexicon.top_terms(telling, ["section", "publication"], n_telling, "score").write.parquet(
        new_output_dir(spark, "telling-terms")
    )
    outlets = parts.groupBy("section").agg(F.countDistinct("publication").cast("int").alias("n_outlets"))
    return outlets.join(evaluate.scores_by(told, ["section"]), "section").select(
        "section", "n_outlets", F.col("n").alias("n_test"), "accuracy", "macro_f1", "majority_share"
    )
