"""Reading input tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from campuslake.session import fresh_folder

_TEMPORARY: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``<root>/<name>.parquet``, a file or a folder of part files."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str, keep: bool = False) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back.

    Later steps then read finished files instead of repeating the work, also
    after an executor is lost, and Spark knows the table's real size when it
    chooses a join.  The columns may be of any type Parquet stores.  Inside
    ``temporary_results`` the files go when that block ends, unless ``keep`` is set.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    made = _TEMPORARY.get()
    if made is not None and not keep:
        made.append(folder)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Delete what ``stored`` writes in this block at its end.

    Only folders that the block made itself are deleted.  What the block returns must
    not read them: store it with ``keep``.
    """
    made: list[str] = []
    outer = _TEMPORARY.set(made)
    try:
        yield
    finally:
        _TEMPORARY.reset(outer)
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
