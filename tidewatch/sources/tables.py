"""Loading the benchmark's tables from a folder of Parquet files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

# Columns each job needs; reading only these lets the Parquet scan prune the
# rest (the raw line text is by far the widest column).
FEED_COLUMNS = ["line_id", "run_id", "source_id", "recv_ms", "line"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, e.g. ``feed_lines`` or ``bench_runs``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_lines(spark: SparkSession, source: str, streaming: bool = False,
               fmt: str = "text", schema: str = "value string", **options) -> DataFrame:
    """Newline-delimited text as a ``value: string`` DataFrame, batch or stream.

    ``fmt`` and ``options`` pass through to Spark, so any line source Spark
    can read works; replayable file or message-queue sources are the ones that
    survive a restart. ``schema`` may add the columns that folder names hold.
    """
    reader = spark.readStream if streaming else spark.read
    return reader.format(fmt).schema(schema).options(**options).load(source)


def spread(df: DataFrame) -> DataFrame:
    """Rebalance a batch scan that yields fewer partitions than the cluster has cores.

    A source stored as a few large row groups scans as a few tasks; parsing
    its text would then leave most cores idle. Sources split into many files
    already have enough partitions and pass through untouched.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def union_sources(dfs: list[DataFrame]) -> DataFrame:
    """Union several line or event sources, keeping duplicates."""
    if not dfs:
        raise ValueError("union_sources needs at least one source")
    return reduce(lambda a, b: a.unionByName(b), dfs)
