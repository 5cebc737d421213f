"""Shared inputs of the jobs in ``plans``: typed events, lines, runs and sides.

Each job takes ``(spark, tables_dir)``: a folder holding the benchmark's tables
as ``<name>.parquet``. The reference SQL constants next to the jobs describe
the same results for DuckDB with each table registered as a view under its
name; they exist to test the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewatch.operators.events import feed_events
from tidewatch.session import work_path
from tidewatch.sources.tables import FEED_COLUMNS, load_table, spread


def load_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(load_table(spark, tables_dir, "feed_lines").select(*FEED_COLUMNS))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under the checkpoint root and read it back.

    Used where one costly input feeds several branches of a plan: the branches
    read the written table instead of recomputing it, and the lineage is cut.
    """
    path = work_path(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def load_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed events of ``feed_lines``: parsed, one per ``line_id``, bad lines dropped."""
    return feed_events(load_feed(spark, tables_dir))


def source_sides(gen_sources: DataFrame) -> DataFrame:
    """``source_id, side``: the lower port of each host feeds the left join input.

    ``gen_sources`` is a small configuration table (one row per endpoint); the
    window below runs over it alone.
    """
    lowest = F.min("port").over(Window.partitionBy("host"))
    return (gen_sources.select("source_id", "host", "port")
                       .withColumn("side", F.when(F.col("port") == lowest, "left").otherwise("right"))
                       .select("source_id", "side"))


def split_sides(events: DataFrame, gen_sources: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deal events to the left and right join inputs by their source's port position."""
    tagged = events.join(source_sides(gen_sources), "source_id")
    return (tagged.where(F.col("side") == "left").drop("side"),
            tagged.where(F.col("side") == "right").drop("side"))


# DuckDB text of the typed events, shared by the reference SQL of the jobs:
# cut before the first '{', read key, value and ts, keep integer times only.
EVENTS_SQL = """
events AS (
  SELECT DISTINCT line_id, run_id, source_id, key, price, ts_ms, recv_ms AS ingest_ms
  FROM (
    SELECT line_id, run_id, source_id, recv_ms,
           json_extract_string(o, '$.key') AS key,
           TRY_CAST(json_extract_string(o, '$.value') AS DOUBLE) AS price,
           CASE WHEN regexp_full_match(trim(json_extract_string(o, '$.ts')), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(json_extract_string(o, '$.ts')) AS BIGINT) END AS ts_ms
    FROM (
      SELECT *, CASE WHEN obj IS NOT NULL AND json_valid(obj) AND json_type(obj) = 'OBJECT'
                     THEN obj END AS o
      FROM (SELECT *, CASE WHEN strpos(line, '{') > 0 THEN substr(line, strpos(line, '{')) END AS obj
            FROM feed_lines)
    )
  )
  WHERE key IS NOT NULL AND isfinite(price) AND ts_ms IS NOT NULL
)"""

# Typed events plus the left/right side of their source.
SIDED_EVENTS_SQL = EVENTS_SQL + """,
sides AS (
  SELECT source_id, CASE WHEN port = min(port) OVER (PARTITION BY host) THEN 'left' ELSE 'right' END AS side
  FROM gen_sources
),
sided AS (SELECT e.*, s.side FROM events e JOIN sides s USING (source_id))"""
