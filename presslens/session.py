"""Session helpers: the shared work folder, bounded broadcasts and small lookups.

Jobs that write tables or cut lineage use the folder the cluster names in
``spark.checkpoint.dir``. A local session without that setting gets a fresh
scratch folder; a cluster session without it is an error, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tables of at most this many bytes, written as JSON, are broadcast to every task.
BROADCAST_BYTES = 128 * 2**20
# Lists pulled to the driver to become literal arrays (stopwords, label sets).
LITERAL_LIST_LIMIT = 100_000


def builder(app_name: str = "presslens", master: str | None = None) -> SparkSession.Builder:
    """Session builder with the settings every job expects."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    return (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints of this session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        root = spark.conf.get("spark.checkpoint.dir", None) or current.rsplit("/", 1)[0]
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="presslens-")
    sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder under the work folder for one run of a job."""
    return f"{work_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def settle(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage, so a lost executor costs one step, lets later steps
    read only the columns they use, and gives joins the true size of the table.
    Tables of whole texts take about a third less room with ``zstd``.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Broadcast ``df`` only when its rows, written as JSON, take at most ``max_bytes``.

    Beyond the bound the frame is returned unhinted and the join shuffles.
    """
    row = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]))
    size = df.agg(F.sum(F.octet_length(row).cast("long"))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def small_list(df: DataFrame, column: str, max_items: int = LITERAL_LIST_LIMIT) -> list:
    """Distinct non-null values of one column of a small, fixed table.

    Raises when the table holds more than ``max_items`` values, so a table that
    was promised to stay small can never flood the driver.
    """
    rows = df.select(column).where(F.col(column).isNotNull()).distinct().limit(max_items + 1).collect()
    if len(rows) > max_items:
        raise ValueError(f"{column}: more than {max_items} values, too many for a literal list")
    return sorted(r[0] for r in rows)


def scalar(df: DataFrame):
    """The single value of a one-row, one-column aggregate."""
    row = df.first()
    return None if row is None else row[0]
