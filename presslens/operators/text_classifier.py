"""A naive Bayes text classifier that is fitted once, saved, and loaded wherever texts are scored.

The model is a folder of small tables: the vocabulary with its idf, the class
priors, the term probabilities and the settings of the vectoriser. Its size is
bounded by classes x vocabulary, whatever it was fitted on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens import schema
from presslens.operators import features, naive_bayes
from presslens.session import checkpoint, settle, small_list


@dataclass
class TextClassifier:
    ngram: str
    stop: list[str]
    vocab: DataFrame  # term, column_index, idf
    prior: DataFrame  # publication, n_docs, log_prior
    loglik: DataFrame  # publication, term, log_theta

    def predict(self, docs: DataFrame) -> DataFrame:
        """(idx, publication, predicted) for documents (idx, publication, clean_text) with distinct idx.

        Documents without a known term get the class of highest prior.
        """
        bow = features.bag_of_words(features.term_counts(docs, self.stop, self.ngram), self.vocab)
        return naive_bayes.predict(features.tfidf(bow, self.vocab), docs, self.prior, self.loglik)

    def save(self, model_dir: str) -> None:
        """Write the model to a new folder."""
        spark = self.vocab.sparkSession
        settings = spark.createDataFrame([(self.ngram, self.stop)], "ngram string, stop array<string>")
        tables = {"vocabulary": self.vocab, "priors": self.prior, "probabilities": self.loglik, "settings": settings}
        for name, table in tables.items():
            table.write.parquet(f"{model_dir}/{name}")


def load(spark: SparkSession, model_dir: str) -> TextClassifier:
    settings = spark.read.parquet(f"{model_dir}/settings").first()
    vocab, prior, loglik = (spark.read.parquet(f"{model_dir}/{name}") for name in ("vocabulary", "priors", "probabilities"))
    return TextClassifier(settings["ngram"], settings["stop"], vocab, prior, loglik)


def fit(
    docs: DataFrame, stop: list[str], ngram: str = "1-2", alpha: float = 0.5, max_features: int = schema.MAX_FEATURES
) -> TextClassifier:
    """Fit vectoriser and classifier on documents (idx, publication, clean_text)."""
    counts = settle(features.term_counts(docs, stop, ngram), "term-counts")
    labels = checkpoint(docs.select("idx", "publication"))
    vocab = features.with_idf(features.vocabulary(counts, max_features), labels.count())
    vocab = checkpoint(vocab.select("term", "column_index", "idf"))
    sums = naive_bayes.class_term_sums(features.tfidf(features.bag_of_words(counts, vocab), vocab), labels)
    prior = checkpoint(naive_bayes.priors(labels))
    loglik = naive_bayes.log_likelihoods(sums, vocab, small_list(prior, "publication"), alpha)
    return TextClassifier(ngram, stop, vocab, prior, checkpoint(loglik))
