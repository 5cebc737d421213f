"""Session helpers: shared work folders for checkpoints and staged tables."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    It must be storage that every executor and the driver can reach (HDFS, an object store; any folder in local mode).
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; set it to a folder on shared storage when creating the session, so that "
            "checkpoints and staged tables survive the loss of an executor"
        )
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def unless_set(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Hold a setting for a while, if the caller has not chosen it."""
    if name in spark.conf.getAll:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that Python can open a local folder."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_path(path: str) -> bool:
    return "://" not in path.replace("file://", "") and os.path.isabs(local_path(path))
