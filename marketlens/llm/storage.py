"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from marketlens.workspace import ensure_checkpoint_dir, shared_dir


def _write(table: DataFrame, name: str) -> tuple[str, DataFrame]:
    path = f"{shared_dir(table.sparkSession)}/marketlens-llm/{name}-{uuid.uuid4().hex}"
    table.write.parquet(path)
    return path, table.sparkSession.read.schema(table.schema).parquet(path)


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` as Parquet to a new shared folder and return what was written.

    Later steps then read the file instead of repeating the work behind it, also
    after an executor is lost.
    """
    return _write(table, name)[1]


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Like :func:`stored`, for tables that are removed at the end of the ``with`` block.

    Whatever is to outlive the block must be stored for good before it ends.
    """
    written = []

    def store(table: DataFrame, name: str) -> DataFrame:
        path, found = _write(table, name)
        written.append(path)
        return found

    try:
        yield store
    finally:
        context = spark.sparkContext
        for name in written:
            path = context._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def checkpointed(table: DataFrame) -> DataFrame:
    """Cut the lineage of a small table."""
    ensure_checkpoint_dir(table.sparkSession)
    return table.checkpoint()
