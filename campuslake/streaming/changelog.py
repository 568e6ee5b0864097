"""Exactly-once micro-batch output.

Each micro-batch writes its rows into ``<folder>/batch_id=<n>``, replacing that
folder, so a batch replayed after a failure rewrites the same files instead of
adding copies.  A batch either adds rows to those before it (``all_rows``) or is a
complete new state of the table (``latest_snapshot``).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def write_batch(df: DataFrame, batch_id: int, folder: str) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def latest_snapshot(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The table that the last finished batch wrote; an empty one before the first.

    Only that batch is read, however long the stream has run.  Readers never find a
    half-written table: a batch counts from the moment its success marker is there.
    """
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/batch_id=*/_SUCCESS")
    markers = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    batches = [int(m.getPath().getParent().getName().partition("=")[2]) for m in markers]
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{folder}/batch_id={max(batches)}")


def all_rows(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    try:
        rows = spark.read.parquet(folder)
        rows.schema
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return rows.drop("batch_id")
