"""Structured Streaming jobs over articles arriving as files in a landing folder.

Each job reads the landing folder with the declared schema, drops deliveries
whose idx it has seen before, and keeps its progress in a checkpoint folder,
so a stopped job restarts where it left off. Files may come in any order: the
seen ids are kept without a time limit, so no late row is lost. For long runs
set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider,
which holds them on disk.

Aggregates keep their counts in the state store and write, per micro-batch,
a snapshot into a new folder named by batch id and run; the result is the
snapshot of the highest batch id. Nothing already written is ever replaced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from presslens import schema
from presslens.functions.dates import month_end, month_start, parse_published_at
from presslens.functions.text import clean_text
from presslens.operators import text_classifier
from presslens.operators.lexicon import counted_words, top_terms
from presslens.session import checkpoint
from presslens.sources.versions import complete_folders


def article_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Articles in arrival order, one new file per micro-batch by default."""
    return (
        spark.readStream.schema(schema.ARTICLES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def unique_deliveries(stream: DataFrame) -> DataFrame:
    """Drop repeated deliveries of an idx, across micro-batches and however late."""
    return stream.dropDuplicates(["idx"])


def typed_stream(stream: DataFrame) -> DataFrame:
    published = parse_published_at("date")
    return stream.select(
        "idx", "article_idx", "publication",
        published.alias("published_at"),
        month_start(published).alias("year_month"),
        "title", "article", "author", "section", "url", "ingested_at",
        (F.col("publication").isNotNull() & published.isNotNull()).alias("is_valid"),
    )


def start_ingest(
    spark: SparkSession, landing_dir: str, checkpoint_dir: str, table_dir: str, files_per_batch: int = 1
) -> list[StreamingQuery]:
    """Append unique deliveries to the typed table and invalid ones to quarantine (exactly-once file sinks)."""
    typed = typed_stream(unique_deliveries(article_stream(spark, landing_dir, files_per_batch)))
    main = (
        typed.writeStream.format("parquet")
        .option("path", f"{table_dir}/articles")
        .option("checkpointLocation", f"{checkpoint_dir}/articles")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    bad = typed.where(~F.col("is_valid")).withColumn(
        "reason",
        F.concat_ws(
            "; ",
            F.when(F.col("publication").isNull(), F.lit("publication is null")),
            F.when(F.col("published_at").isNull(), F.lit("date does not parse")),
        ),
    )
    quarantine = (
        bad.writeStream.format("parquet")
        .option("path", f"{table_dir}/quarantine")
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    return [main, quarantine]


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(schema.TYPED_ARTICLES).parquet(f"{table_dir}/articles")


def _snapshot_writer(out_dir: str, finish=None):
    run = uuid.uuid4().hex[:8]

    def write(batch: DataFrame, batch_id: int) -> None:
        result = finish(batch) if finish else batch
        result.write.parquet(f"{out_dir}/snapshot={batch_id:012d}-{run}")

    return write


def _start_snapshots(agg: DataFrame, checkpoint_dir: str, out_dir: str, finish=None) -> StreamingQuery:
    return (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_snapshot_writer(out_dir, finish))
        .trigger(availableNow=True)
        .start()
    )


def latest_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The snapshot of the highest micro-batch id."""
    snaps = spark.read.parquet(out_dir)
    last = snaps.agg(F.max("snapshot")).first()[0]
    return snaps.where(F.col("snapshot") == F.lit(last)).drop("snapshot")


def start_source_counts(
    spark: SparkSession, landing_dir: str, checkpoint_dir: str, out_dir: str, files_per_batch: int = 1
) -> StreamingQuery:
    """Articles per outlet (distinct idx), updated per micro-batch."""
    rows = unique_deliveries(article_stream(spark, landing_dir, files_per_batch)).where(F.col("publication").isNotNull())
    agg = rows.groupBy("publication").agg(F.count(F.lit(1)).alias("n_articles"))
    return _start_snapshots(agg, checkpoint_dir, out_dir)


def start_monthly_counts(
    spark: SparkSession, landing_dir: str, checkpoint_dir: str, out_dir: str, files_per_batch: int = 1
) -> StreamingQuery:
    """Articles per outlet and month end, late arrivals counted into their month."""
    rows = unique_deliveries(article_stream(spark, landing_dir, files_per_batch)).withColumn("_ts", parse_published_at("date"))
    rows = rows.where(F.col("publication").isNotNull() & F.col("_ts").isNotNull())
    agg = rows.groupBy("publication", month_end("_ts").alias("month_end")).agg(F.count(F.lit(1)).alias("n_articles"))
    return _start_snapshots(agg, checkpoint_dir, out_dir)


def start_top_words(
    spark: SparkSession, landing_dir: str, checkpoint_dir: str, out_dir: str, stop: list[str], n_top: int = 15, files_per_batch: int = 1
) -> StreamingQuery:
    """Word counts per outlet in the state store; each snapshot holds the top n_top per outlet."""
    rows = unique_deliveries(article_stream(spark, landing_dir, files_per_batch)).where(F.col("publication").isNotNull())
    words = rows.select("publication", F.explode(counted_words(clean_text("article"), stop)).alias("term"))
    agg = words.groupBy("publication", "term").agg(F.count(F.lit(1)).alias("n"))

    def finish(batch: DataFrame) -> DataFrame:
        return top_terms(batch, ["publication"], n_top).select("publication", "rank", "term", "n")

    return _start_snapshots(agg, checkpoint_dir, out_dir, finish)


SCORED = "idx bigint, publication string, predicted string"


def start_scoring(
    spark: SparkSession, landing_dir: str, checkpoint_dir: str, out_dir: str, model_dir: str, files_per_batch: int = 1
) -> StreamingQuery:
    """Predict the outlet of each arriving article that has a body, with the model saved in ``model_dir``.

    Each micro-batch writes its rows to a new folder named by batch id and run.
    A batch repeated after a stop gives the same rows again, and readers take
    one complete folder of each batch.
    """
    model = text_classifier.load(spark, model_dir)
    run = uuid.uuid4().hex[:8]
    rows = article_stream(spark, landing_dir, files_per_batch).where(F.col("article").isNotNull())
    docs = unique_deliveries(rows.select("idx", "publication", clean_text("article").alias("clean_text")))

    def write(batch: DataFrame, batch_id: int) -> None:
        model.predict(checkpoint(batch)).write.parquet(f"{out_dir}/batch-{batch_id:012d}-{run}")

    return (
        docs.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def read_scored(spark: SparkSession, out_dir: str) -> DataFrame:
    """(idx, publication, predicted) of all articles scored so far."""
    by_batch = {path.rsplit("-", 1)[0]: path for path in complete_folders(spark, f"{out_dir}/batch-*")}
    return spark.read.schema(SCORED).parquet(*by_batch.values()) if by_batch else spark.createDataFrame([], SCORED)
