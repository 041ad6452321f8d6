"""Tables kept as a sequence of complete versions under one folder.

Every write goes to a new folder ``v<number>-<kind>-<id>``. Spark marks it with
``_SUCCESS`` when all its files are there, and only marked folders are read, so
a failed write is never seen and nothing written before is touched. A ``base``
folder replaces what came before it; an ``add`` folder adds rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a glob pattern whose write was completed, by name."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(f.getPath().getParent().toString() for f in found)


def current_paths(spark: SparkSession, table_dir: str) -> list[str]:
    """The folders that make up the table now, oldest first; none for a new table."""
    folders = complete_folders(spark, f"{table_dir}/v*-*")
    bases = [i for i, f in enumerate(folders) if "-base-" in f.rsplit("/", 1)[1]]
    return folders[bases[-1] :] if bases else folders


def next_path(spark: SparkSession, table_dir: str, kind: str) -> str:
    """A new folder for the next version; ``kind`` is ``base`` or ``add``."""
    last = current_paths(spark, table_dir)[-1:]
    number = int(last[0].rsplit("/", 1)[1][1:].split("-")[0]) + 1 if last else 1
    return f"{table_dir}/v{number:09d}-{kind}-{uuid.uuid4().hex[:8]}"


def read_current(spark: SparkSession, table_dir: str, declared: StructType) -> DataFrame:
    """The table as it stands; without rows if nothing was written yet."""
    paths = current_paths(spark, table_dir)
    return spark.read.schema(declared).parquet(*paths) if paths else spark.createDataFrame([], declared)


def replace_table(df: DataFrame, table_dir: str) -> None:
    df.write.parquet(next_path(df.sparkSession, table_dir, "base"))


def add_unseen(df: DataFrame, table_dir: str, key: str) -> None:
    """Add the rows whose ``key`` the table does not have yet."""
    spark = df.sparkSession
    if current_paths(spark, table_dir):
        df = df.join(read_current(spark, table_dir, df.schema).select(key), key, "left_anti").select(df.columns)
    df.write.parquet(next_path(spark, table_dir, "add"))
