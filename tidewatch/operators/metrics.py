"""Throughput, backlog and run-level metrics.

Running totals are computed on per-second counts, never on raw rows: rows are
first counted per group and second (a combined aggregate), and only those
counts, bounded by the length of a run in seconds, are ordered per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewatch.functions.timecols import floor_div


def rate_series(df: DataFrame, time_col: str, by=(), bucket_ms: int = 1000,
                bucket_col: str = "second", count_col: str = "n") -> DataFrame:
    """Rows per group and time bucket; with 1000 ms buckets, per epoch second."""
    return (df.withColumn(bucket_col, floor_div(F.col(time_col), bucket_ms))
              .groupBy(*by, bucket_col)
              .agg(F.count(F.lit(1)).alias(count_col)))


def cumulative_throughput(counts: DataFrame, by=("run_id",), bucket_col: str = "second",
                          count_col: str = "lines", seconds_per_bucket: int = 1) -> DataFrame:
    """Rows so far divided by whole seconds elapsed since the group's first bucket.

    Input: one row per group and bucket with a count. Output adds
    ``rows_so_far`` and ``throughput``, which is 0 in the first bucket.
    """
    order = Window.partitionBy(*by).orderBy(bucket_col)
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.min(bucket_col).over(Window.partitionBy(*by))
    elapsed = (F.col(bucket_col) - first) * seconds_per_bucket
    out = counts.withColumn("rows_so_far", F.sum(count_col).over(running).cast("long"))
    return out.withColumn(
        "throughput",
        F.when(elapsed == 0, F.lit(0).cast("long"))
         .otherwise(F.floor(F.col("rows_so_far") / elapsed).cast("long")))


def backlog_series(events: DataFrame, produced_col: str = "ts_ms", consumed_col: str = "ingest_ms",
                   by=("run_id",), bucket_ms: int = 1000, bucket_col: str = "second") -> DataFrame:
    """Queue depth per group and bucket: produced minus received so far.

    Each event adds one to ``produced`` in the bucket of its creation time and
    one to ``received`` in the bucket of its arrival; running sums of the two
    per-bucket counts give the totals up to the end of each bucket.
    """
    by = list(by)
    marks = events.select(
        *by,
        F.explode(F.array(
            F.struct(floor_div(F.col(produced_col), bucket_ms).alias("b"), F.lit(1).alias("p"), F.lit(0).alias("r")),
            F.struct(floor_div(F.col(consumed_col), bucket_ms).alias("b"), F.lit(0).alias("p"), F.lit(1).alias("r")),
        )).alias("m"))
    per_bucket = (marks.groupBy(*by, F.col("m.b").alias(bucket_col))
                       .agg(F.sum("m.p").alias("_p"), F.sum("m.r").alias("_r")))
    running = Window.partitionBy(*by).orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (per_bucket
            .withColumn("produced", F.sum("_p").over(running).cast("long"))
            .withColumn("received", F.sum("_r").over(running).cast("long"))
            .withColumn("backlog", F.col("produced") - F.col("received"))
            .select(*by, bucket_col, "produced", "received", "backlog"))


def run_summary(lines: DataFrame, time_col: str = "recv_ms", by=("run_id", "source_id"),
                count_col: str = "lines") -> DataFrame:
    """Per group: row count, first and last time, and mean rows per second."""
    out = (lines.groupBy(*by)
                .agg(F.count(F.lit(1)).alias(count_col),
                     F.min(time_col).alias("first_recv_ms"),
                     F.max(time_col).alias("last_recv_ms")))
    span = F.col("last_recv_ms") - F.col("first_recv_ms")
    return out.withColumn(
        "lines_per_second",
        F.when(span != 0, F.col(count_col) / (span / F.lit(1000.0))).cast("double"))


def step_deltas(df: DataFrame, by, order_col: str, value_col: str,
                delta_col: str, gap_col: str) -> DataFrame:
    """Difference of ``value_col`` and ``order_col`` to the previous row of the group."""
    w = Window.partitionBy(*by).orderBy(order_col)
    return (df.withColumn(delta_col, F.col(value_col) - F.lag(value_col).over(w))
              .withColumn(gap_col, F.col(order_col) - F.lag(order_col).over(w)))
