"""Part-two experiments: tuning, linear models, ablation, label-set swaps and PCA."""

from __future__ import annotations

import logging
import math
import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presslens import schema
from presslens.operators import evaluate, linear, mentions, naive_bayes, split, tuning, word_vectors
from presslens.operators.features import features_terms_column
from presslens.operators.imbalance import REMEDIES, remedy_rows
from presslens.operators.pca import principal_components, project
from presslens.plans import classification as cl
from presslens.plans import mentions as mention_plans
from presslens.plans.words import stopword_list
from presslens.session import checkpoint, new_output_dir, settle, small_list
from presslens.sources import tables

log = logging.getLogger(__name__)

NGRAMS = ["1-1", "1-2"]
ALPHAS = [0.01, 0.1, 0.5, 1.0]
TUNED_ALPHA = 0.5
TUNED_NGRAM = "1-2"
WIRE_OUTLET = "Corvex Wire"


def _stop(spark: SparkSession, data_dir: str) -> list[str]:
    return stopword_list(spark, data_dir, ("base", "extra"))


def _train_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.split_documents(spark, data_dir).where(F.col("part") == "train").select("idx", "publication", "clean_text")


def cross_validate(
    spark: SparkSession, data_dir: str, k: int, ngrams: list[str], alphas: list[float], write_to: str | None = None
) -> DataFrame:
    """(ngram, alpha, fold, accuracy) of naive Bayes with k stratified folds of the training part."""
    docs = checkpoint(_train_docs(spark, data_dir))
    folds = split.stratified_folds(docs.select("idx", "publication"), k, schema.SEED)
    if write_to:
        folds.write.parquet(f"{write_to}/folds")
        folds = spark.read.parquet(f"{write_to}/folds")
    stop = _stop(spark, data_dir)
    parts = [tuning.cv_accuracy(docs, folds, stop, ng, alphas, k).withColumn("ngram", F.lit(ng)) for ng in ngrams]
    return reduce(DataFrame.unionByName, parts).select("ngram", "alpha", "fold", "accuracy")


def cv_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold stratified cross-validation of naive Bayes over n-gram range and smoothing."""
    out = new_output_dir(spark, "cv_grid_search")
    scores = cross_validate(spark, data_dir, 5, NGRAMS, ALPHAS, write_to=out)
    scores.write.parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


def summarise_scores(scores: DataFrame) -> DataFrame:
    agg = scores.groupBy("ngram", "alpha").agg(
        F.avg("accuracy").alias("mean_accuracy"), F.stddev_samp("accuracy").alias("std_accuracy")
    )
    rank = F.row_number().over(Window.orderBy(F.desc("mean_accuracy"), F.asc("ngram"), F.asc("alpha")))
    return agg.withColumn("rank", rank.cast("int"))


def cv_scores_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample standard deviation of cross-validation accuracy per configuration, ranked."""
    return summarise_scores(cv_grid_search(spark, data_dir))


def _best_model(spark: SparkSession, data_dir: str) -> tuple[str, float, DataFrame]:
    """The best grid configuration and its predictions for the test part after a refit on the training part."""
    best = cv_scores_summary(spark, data_dir).where(F.col("rank") == 1).first()
    m = cl.text_model(spark, data_dir, ngram=best["ngram"])
    return best["ngram"], float(best["alpha"]), cl.naive_bayes_run(m, best["alpha"]).predictions


def nb_best_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the best grid configuration on the training part and score it on the test part."""
    ngram, alpha, predictions = _best_model(spark, data_dir)
    return evaluate.scores(predictions).select(
        F.lit(ngram).alias("ngram"), F.lit(alpha).alias("alpha"), "accuracy", "macro_f1"
    )


def confusion_matrix_nb_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test articles by true and predicted outlet for the best naive Bayes of the grid, zeros kept."""
    return evaluate.confusion(_best_model(spark, data_dir)[2], _set_classes(spark, data_dir))


def class_report_nb_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per outlet of the best naive Bayes of the grid."""
    return evaluate.class_report(confusion_matrix_nb_tuned(spark, data_dir))


def cv_k_sweep(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = (2, 3, 5, 10)) -> DataFrame:
    """Cross-validated accuracy of the tuned naive Bayes for several fold counts.

    The folds of all counts are numbered through and evaluated in one run. A
    fold number modulo a common multiple of the counts gives the fold of each.
    """
    started = time.time()
    docs = checkpoint(_train_docs(spark, data_dir))
    common = split.stratified_folds(docs.select("idx", "publication"), math.lcm(*ks), schema.SEED)
    numbered = F.array(*[F.col("fold") % k + sum(ks[:i]) for i, k in enumerate(ks)])
    folds = common.select("idx", "publication", F.explode(numbered).alias("fold"))
    scores = tuning.cv_accuracy(docs, folds, _stop(spark, data_dir), TUNED_NGRAM, [TUNED_ALPHA], sum(ks))
    k_of = F.array(*[F.lit(k) for k in ks for _ in range(k)])
    summary = checkpoint(
        scores.groupBy(F.get(k_of, F.col("fold")).alias("k")).agg(
            F.count(F.lit(1)).cast("int").alias("n_folds"),
            F.avg("accuracy").alias("mean_accuracy"),
            F.stddev_pop("accuracy").alias("std_accuracy"),
        )
    )
    log.info("cross-validation with %s folds took %.1f s", ks, time.time() - started)
    return summary


def _vectors(m: cl.TextModel, ngram: str, stop: list[str]) -> tuple[DataFrame, DataFrame]:
    """Features of the training and the test part, written once, since solvers and scores read them again and again."""
    docs = features_terms_column(m.docs, stop, ngram)
    vec = settle(linear.vectorise(docs, m.vocab).select("idx", "publication", "part", "features"), "feature-vectors")
    train = linear.sized_for_iterations(vec.where(F.col("part") == "train"), m.n_train)
    return train, vec.where(F.col("part") == "test")


def svm_run(m: cl.TextModel, ngram: str, stop: list[str], classes: list[str]) -> DataFrame:
    train, test = _vectors(m, ngram, stop)
    predicted = linear.svm_predict(train, test, classes)
    train.unpersist()
    return predicted


def _train_classes(m: cl.TextModel) -> list[str]:
    return sorted(r[0] for r in m.labels.where(F.col("part") == "train").select("publication").distinct().collect())


def svm_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted outlet of each test article by a one-versus-rest linear SVM on 1-2-gram TF-IDF."""
    stop = _stop(spark, data_dir)
    m = cl.text_model(spark, data_dir, ngram="1-2")
    return svm_run(m, "1-2", stop, _train_classes(m))


def logreg_predictions(spark: SparkSession, data_dir: str, ngram: str = "1-1") -> DataFrame:
    """Predicted outlet and its probability by multinomial logistic regression, on unigram TF-IDF by default."""
    stop = _stop(spark, data_dir)
    m = cl.text_model(spark, data_dir, ngram=ngram)
    train, test = _vectors(m, ngram, stop)
    predicted = linear.logreg_predict(train, test, _train_classes(m))
    train.unpersist()
    return predicted


def confusion_matrix_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test articles by true and predicted outlet for the linear SVM, zeros kept."""
    return evaluate.confusion(svm_predictions(spark, data_dir), _set_classes(spark, data_dir))


def svm_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per outlet of the linear SVM."""
    return evaluate.class_report(confusion_matrix_svm(spark, data_dir))


def logreg_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per outlet of logistic regression on the SVM's features, unigrams and bigrams."""
    return evaluate.class_report(evaluate.confusion(logreg_predictions(spark, data_dir, "1-2"), _set_classes(spark, data_dir)))


def _set_classes(spark: SparkSession, data_dir: str) -> list[str]:
    return small_list(tables.label_set(spark, data_dir, cl.MAIN_SET), "publication")


def _ablation(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    rows = mention_plans.ablation_rows(spark, data_dir)
    variants = mention_plans.ablation_variants(spark, data_dir)
    texts = mentions.ablate_keywords(rows, variants)
    parts = split.stratified_split(rows.select("idx", "publication"), schema.TEST_SHARE, schema.SEED)
    stop = _stop(spark, data_dir)
    out = []
    for variant in variants:
        docs = texts.where(F.col("variant") == variant).join(parts.select("idx", "part"), "idx").select(
            "idx", "publication", F.col("text").alias("clean_text"), "part"
        )
        m = cl.fit_text_model(settle(docs, "ablation-texts"), stop, TUNED_NGRAM)
        if model == "nb":
            pred = cl.naive_bayes_run(m, TUNED_ALPHA).predictions
        else:
            pred = svm_run(m, TUNED_NGRAM, stop, _train_classes(m))
        r = pred.agg(
            F.avg((F.col("publication") == F.col("predicted")).cast("double")).alias("accuracy"),
            evaluate.recall_of(pred, WIRE_OUTLET).alias("recall_wire"),
        ).first()
        out.append((variant, float(r["accuracy"]), None if r["recall_wire"] is None else float(r["recall_wire"])))
    return spark.createDataFrame(out, "variant string, accuracy double, recall_wire double")


def ablation_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes accuracy and wire recall with outlet names removed from the text."""
    return _ablation(spark, data_dir, "nb")


def ablation_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM accuracy and wire recall with outlet names removed from the text."""
    return _ablation(spark, data_dir, "svm")


def _model_rows(spark: SparkSession, data_dir: str, set_name: str, text_column: str) -> list[tuple]:
    stop = _stop(spark, data_dir)
    docs = cl.split_documents(spark, data_dir, set_name, text_column)
    m = cl.fit_text_model(docs, stop, TUNED_NGRAM)
    test = m.labels.where(F.col("part") == "test")
    base = evaluate.majority(test).first()
    rows = []
    for name in ("nb", "svm"):
        if name == "nb":
            pred = cl.naive_bayes_run(m, TUNED_ALPHA).predictions
        else:
            pred = svm_run(m, TUNED_NGRAM, stop, _train_classes(m))
        s = evaluate.scores(checkpoint(pred)).first()
        rows.append((name, int(base["n_test"]), float(s["accuracy"]), float(s["macro_f1"]), float(base["baseline"])))
    return rows


def label_set_swap(spark: SparkSession, data_dir: str, sets: tuple[str, ...] = ("imbalanced", "balanced_trio")) -> DataFrame:
    """Naive Bayes and SVM on an imbalanced and a balanced label set."""
    rows = [(s, *r) for s in sets for r in _model_rows(spark, data_dir, s, "article")]
    return spark.createDataFrame(
        rows, "set_name string, model string, n_test bigint, accuracy double, macro_f1 double, majority_share double"
    )


def title_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes and SVM classifying outlets from titles instead of bodies."""
    rows = _model_rows(spark, data_dir, cl.MAIN_SET, "title")
    return spark.createDataFrame(rows, "model string, n_test bigint, accuracy double, macro_f1 double, majority_share double")


def _components(m: cl.TextModel, k: int):
    train = m.weights_of("train").select("idx", "column_index", "weight")
    n_features = m.vocab.count()
    return principal_components(train, m.n_train, n_features, k), n_features


def _train_map(m: cl.TextModel) -> DataFrame:
    """(idx, publication, pc1, pc2, ratio1, ratio2) of the training documents of a model."""
    comp, _ = _components(m, 2)
    docs = m.labels.where(F.col("part") == "train").select("idx", "publication")
    coords = project(m.weights_of("train"), docs, comp)
    ratios = list(comp.ratios) + [None, None]
    for i in range(comp.vectors.shape[1] + 1, 3):
        coords = coords.withColumn(f"pc{i}", F.lit(None).cast("double"))
    return coords.select(
        "idx", "publication", "pc1", "pc2",
        F.lit(ratios[0]).cast("double").alias("ratio1"), F.lit(ratios[1]).cast("double").alias("ratio2"),
    )


def pca_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training documents on the first two principal components of the centred TF-IDF matrix."""
    return _train_map(cl.text_model(spark, data_dir))


def pca_label_set_map(spark: SparkSession, data_dir: str, set_name: str = "balanced_trio") -> DataFrame:
    """The same map for another label set with unigrams and bigrams, to see whether its outlets separate better."""
    return _train_map(cl.text_model(spark, data_dir, TUNED_NGRAM, set_name))


PCA_CONFIGURATIONS = [
    ("c1", "1-1", False, False),
    ("c2", "1-1", True, False),
    ("c3", "1-1", True, True),
    ("c4", "1-2", True, True),
]


# Each departs from the first in one setting only.
PCA_SINGLE_CHANGES = [
    ("base", "1-1", False, True),
    ("stopwords", "1-1", True, True),
    ("no_idf", "1-1", False, False),
    ("bigrams", "1-2", False, True),
]


def _explained(spark: SparkSession, data_dir: str, configurations: list[tuple], write_to: str | None = None) -> DataFrame:
    docs = checkpoint(cl.split_documents(spark, data_dir))
    rows, counts = [], {}
    for name, ngram, use_stop, use_idf in configurations:
        stop = _stop(spark, data_dir) if use_stop else []
        # Settings that differ in the idf alone count the same terms.
        m = cl.fit_text_model(docs, stop, ngram, schema.MAX_FEATURES, use_idf, counts.get((ngram, use_stop)))
        counts[ngram, use_stop] = m.counts
        comp, n_features = _components(m, 2)
        rows += [(name, i + 1, float(r), int(n_features)) for i, r in enumerate(comp.ratios)]
        if write_to:
            train = docs.where(F.col("part") == "train").select("idx", "publication")
            project(m.weights_of("train"), train, comp).write.parquet(f"{write_to}/configuration={name}")
    return spark.createDataFrame(rows, "configuration string, component int, ratio double, n_features bigint")


def pca_configurations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explained variance of the first two components for four cumulative vectoriser settings."""
    return _explained(spark, data_dir, PCA_CONFIGURATIONS)


def pca_single_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explained variance of the first two components when one vectoriser setting at a time changes.

    The coordinates of the training documents are written for each configuration.
    """
    return _explained(spark, data_dir, PCA_SINGLE_CHANGES, new_output_dir(spark, "pca-single-changes"))


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explained and cumulative variance of the first ten principal components."""
    comp, _ = _components(cl.text_model(spark, data_dir), 10)
    rows, cum = [], 0.0
    for i, r in enumerate(comp.ratios):
        cum += float(r)
        rows.append((i + 1, float(r), cum))
    return spark.createDataFrame(rows, "component int, ratio double, cumulative double")


def imbalance_remedies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes scores per outlet when small outlets are helped by sampling or class weights.

    The split, the vocabulary and the weights of terms stay the same; a remedy
    only changes how much each training row counts.
    """
    m, classes = cl.text_model(spark, data_dir), _set_classes(spark, data_dir)
    weights = checkpoint(m.weights)
    test_docs = m.labels.where(F.col("part") == "test").select("idx", "publication")
    used = checkpoint(remedy_rows(m.labels.where(F.col("part") == "train").select("idx", "publication"), schema.SEED))
    reports = []
    for remedy in REMEDIES:
        rows = used.where(F.col("remedy") == remedy).select("idx", "publication", "repeats", "fit_weight")
        prior = naive_bayes.priors(rows, weight="fit_weight")
        weighted = weights.join(rows.select("idx", "fit_weight"), "idx").withColumn("weight", F.col("weight") * F.col("fit_weight"))
        sums = naive_bayes.class_term_sums(weighted, rows)
        loglik = naive_bayes.log_likelihoods(sums, m.vocab, small_list(prior, "publication"), 1.0)
        predicted = naive_bayes.predict(m.part(weights, "test"), test_docs, prior, loglik)
        scores = evaluate.per_class(evaluate.confusion(predicted, classes)).withColumnRenamed("cls", "publication")
        sizes = rows.groupBy("publication").agg(F.sum("repeats").alias("n_train"))
        reports.append(
            scores.join(sizes, "publication", "left").select(
                F.lit(remedy).alias("remedy"), "publication", F.coalesce("n_train", F.lit(0)).alias("n_train"), "precision", "recall", "f1"
            )
        )
    return reduce(DataFrame.unionByName, reports)


def dense_vector_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do dense article vectors, learnt from the company words keep, tell outlets apart better than TF-IDF?

    Both rows give the scores of the same linear SVM on the same split. Word
    and article vectors are written to the work folder.
    """
    stop = _stop(spark, data_dir)
    docs = checkpoint(cl.split_documents(spark, data_dir))
    sparse = cl.fit_text_model(docs, stop, "1-2")
    rows = [("tfidf", sparse.vocab.count(), svm_run(sparse, "1-2", stop, _train_classes(sparse)))]

    m = cl.fit_text_model(docs, stop)
    vectors = word_vectors.learn(docs.where(F.col("part") == "train"), stop, m.vocab)
    settle(word_vectors.as_table(vectors, m.vocab), "word-vectors")
    made = settle(word_vectors.text_vectors(m.labels, m.weights, vectors), "article-vectors")
    train = linear.sized_for_iterations(made.where(F.col("part") == "train"), m.n_train)
    rows.append(("dense", vectors.shape[1], linear.svm_predict(train, made.where(F.col("part") == "test"), _train_classes(m))))

    scored = []
    for name, n_features, predicted in rows:
        found = evaluate.scores_by(predicted, []).first()
        scored.append((name, n_features, found["n"], found["accuracy"], found["macro_f1"]))
    train.unpersist()
    return spark.createDataFrame(scored, "features string, n_features int, n_test bigint, accuracy double, macro_f1 double")
