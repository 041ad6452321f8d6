"""The corpus pipeline from raw documents to token ids."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from presslens.llm import piece_dropout
from tests.conftest import data_root


def test_pipeline_drops_copies_and_encodes_what_is_left(spark, tmp_path):
    folder = str(tmp_path)
    docs = spark.read.parquet(f"{data_root()}/sf0.001/documents.parquet")
    # Columns whose names the stages also use, and every document a second time under another id.
    named = docs.select("*", *[F.lit("x").alias(c) for c in ("copy", "score", "shard")])
    named.union(named.withColumn("doc_id", F.col("doc_id") + 1_000_000)).write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{data_root()}/sf0.001/labels.parquet").write.parquet(f"{folder}/labels.parquet")
    coded = corpus_pipeline.run(spark, folder).persist()
    assert coded.count() > 0 and coded.where("NOT lossless OR doc_id >= 1000000").count() == 0
    texts = piece_dropout.decode(coded, piece_dropout.model_file()).distinct()
    assert texts.join(docs.select("doc_id", F.col("text").alias("want")), "doc_id").where("text != coalesce(want, '')").count() == 0
    assert texts.groupBy("text").count().where("count > 1").count() == 0
