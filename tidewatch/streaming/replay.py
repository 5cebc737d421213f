"""Replaying a captured table as an ordered file stream.

A benchmark feed captured as a table can be replayed through Structured Streaming in arrival order. Spark range-partitions
the table by arrival into many files at once. Releasing a file moves it into a landing folder and sets its modification
time to its place in the order, which is the order in which a file stream reads. Only file names pass through the
driver. The stream's checkpoint remembers which files were processed, so a restarted query continues where it stopped.

The folder must be on a file system that keeps modification times, such as HDFS or a local disk.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.timecols import floor_to

#: Milliseconds between the modification times of successive files, and that of the first one.
STEP_MS = 10
FIRST_MS = 1_000_000_000_000


@dataclass(frozen=True)
class Replay:
    staging: str
    landing: str


def stage(df: DataFrame, order_col: str, root: str, files: int | None = None, tie_col: str | None = None, folders=()) -> Replay:
    """Write ``df`` in order of ``order_col`` as files below ``root/staging``; nothing is released yet.

    Without ``files``, adaptive execution sizes the files by bytes. Rows equal in ``order_col`` share a file, or one in each
    of their ``folders``. What an earlier call on the same ``root`` has staged is used again.
    """
    replay = Replay(f"{root}/staging", f"{root}/landing")
    if not _path(df.sparkSession, f"{replay.staging}/_SUCCESS")[1]:
        ranged = df.repartitionByRange(files, order_col) if files else df.repartitionByRange(order_col)
        order = [order_col, tie_col] if tie_col else [order_col]
        ranged.sortWithinPartitions(*order).write.mode("overwrite").partitionBy(*folders).parquet(replay.staging)
    return replay


def release(spark: SparkSession, replay: Replay, count: int | None = None, first: int = 0) -> None:
    """Move the next ``count`` staged files (all, if not given) into the landing folder, in order.

    A file is in one of the two folders at any time, so a job that starts again on the same ``root`` finds no line twice.
    ``first`` is the place of the first staged file, where other files were released to the same folder before.
    """
    staging, staged = _path(spark, replay.staging)
    landing, there = _path(spark, replay.landing)
    fs = staging.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not there:
        fs.mkdirs(landing)
    waiting = [s.getPath() for s in (fs.listStatus(staging) if staged else []) if s.getPath().getName().startswith("part-")]
    place = lambda path: int(re.match(r"part-(\d+)", path.getName())[1])
    for path in sorted(waiting, key=place)[:count]:
        stamp = FIRST_MS + STEP_MS * (first + place(path))
        fs.setTimes(path, stamp, -1)
        if fs.getFileStatus(path).getModificationTime() != stamp:
            raise RuntimeError(f"{replay.staging} is on a file system that does not keep modification times")
        if not fs.rename(path, spark._jvm.org.apache.hadoop.fs.Path(landing, path.getName())):
            raise RuntimeError(f"could not move {path} to {replay.landing}")


def read_stream(spark: SparkSession, replay: Replay, files_per_trigger: int | None = None, schema: str | None = None) -> DataFrame:
    """The landing folder as a stream in arrival order, by default one file per core in each micro-batch."""
    return (spark.readStream.schema(schema or spark.read.parquet(replay.landing).schema)
                 .option("maxFilesPerTrigger", files_per_trigger or spark.sparkContext.defaultParallelism)
                 .parquet(replay.landing))


def largest_lateness(events: DataFrame, order_col: str, tie_col: str, time_col: str, bucket_ms: int = 60_000) -> int:
    """Largest amount by which a row's time lies below the newest time of the rows that arrived before it.

    Rows are compared within one minute of arrival, and minutes by their newest times, so no task sees the whole feed.
    """
    rows = events.select(floor_to(F.col(order_col), bucket_ms).alias("bucket"), order_col, tie_col, F.col(time_col).alias("t"))
    past = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = rows.groupBy("bucket").agg(F.max("t").alias("newest")).select("bucket", F.max("newest").over(past).alias("earlier"))
    inside = Window.partitionBy("bucket").orderBy(order_col, tie_col).rowsBetween(Window.unboundedPreceding, -1)
    behind = F.greatest("earlier", F.max("t").over(inside)) - F.col("t")
    worst = rows.join(buckets, "bucket").select(behind.alias("behind")).agg(F.max("behind")).first()[0]
    return max(0, int(worst or 0))


def _path(spark: SparkSession, name: str):
    """A Hadoop path, and whether it exists."""
    path = spark._jvm.org.apache.hadoop.fs.Path(name)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
