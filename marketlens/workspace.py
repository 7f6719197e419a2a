"""Where jobs keep the tables they store between steps.

Stored tables (staging, the fact, saved reports, stream state) live under the
shared folder that the cluster names in ``spark.checkpoint.dir``: every executor
and a restarted driver can reach it, unlike a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that all executors share"
        )
    return configured.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")


def files_state(spark: SparkSession, paths: Iterable[str]) -> tuple[tuple[int, int, int], ...]:
    """Files, bytes and time of the last change under each path; differs once a table is replaced."""
    context = spark.sparkContext
    state = []
    for name in paths:
        path = context._jvm.org.apache.hadoop.fs.Path(name)
        files = path.getFileSystem(context._jsc.hadoopConfiguration())
        content = files.getContentSummary(path)
        changed = files.getFileStatus(path).getModificationTime()
        state.append((content.getFileCount(), content.getLength(), changed))
    return tuple(state)


def workspace(spark: SparkSession, source: str, name: str) -> str:
    """A stable folder for table ``name`` derived from the input folder ``source``.

    Each input folder gets its own area, so runs over different inputs do not
    replace each other's tables, while reruns over the same input do.
    """
    absolute = source if "://" in source else os.path.abspath(source)
    key = hashlib.sha1(absolute.encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/marketlens/{key}/{name}"
