"""Reports over the generators' own logs (``gen_stats``).

A generator instance logs, per role (``producer`` fills its queue,
``consumer`` hands rows to the socket), how many rows it has handled by a
given second. A second can be logged more than once and log order can step
backwards, so every report first takes the largest counter per instance,
role and second, and orders by the second's value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewatch.operators.asof import latest_before
from tidewatch.operators.metrics import step_deltas
from tidewatch.session import work_path
from tidewatch.sources.sinks import write_metrics
from tidewatch.sources.tables import load_table


def counters(gen_stats: DataFrame, by=("gen_id", "role", "second")) -> DataFrame:
    """Largest non-null ``row_index`` per instance, role and second."""
    return (gen_stats.where(F.col("row_index").isNotNull())
                     .groupBy(*by).agg(F.max("row_index").alias("row_index")))


def generator_rate_from_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows handled between consecutive logged seconds, per instance and role."""
    c = counters(load_table(spark, tables_dir, "gen_stats"))
    return (step_deltas(c, ["gen_id", "role"], "second", "row_index", "rows_since_prev", "seconds_since_prev")
            .select("gen_id", "role", "second", "row_index", "rows_since_prev", "seconds_since_prev"))


GENERATOR_RATE_FROM_LOGS_SQL = """
WITH c AS (SELECT gen_id, role, second, max(row_index) AS row_index FROM gen_stats
           WHERE row_index IS NOT NULL GROUP BY ALL)
SELECT gen_id, role, second, row_index,
       row_index - lag(row_index) OVER (PARTITION BY gen_id, role ORDER BY second) AS rows_since_prev,
       second - lag(second) OVER (PARTITION BY gen_id, role ORDER BY second) AS seconds_since_prev
FROM c
"""


def generator_backlog_from_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instance and second logged by both roles: rows produced but not yet sent."""
    c = counters(load_table(spark, tables_dir, "gen_stats"))
    per_second = (c.groupBy("gen_id", "second")
                   .agg(F.max(F.when(F.col("role") == "producer", F.col("row_index"))).alias("produced"),
                        F.max(F.when(F.col("role") == "consumer", F.col("row_index"))).alias("consumed")))
    return (per_second.where(F.col("produced").isNotNull() & F.col("consumed").isNotNull())
                      .withColumn("backlog", F.col("produced") - F.col("consumed"))
                      .select("gen_id", "second", "produced", "consumed", "backlog"))


GENERATOR_BACKLOG_FROM_LOGS_SQL = """
WITH c AS (SELECT gen_id, role, second, max(row_index) AS row_index FROM gen_stats
           WHERE row_index IS NOT NULL GROUP BY ALL)
SELECT p.gen_id, p.second, p.row_index AS produced, q.row_index AS consumed,
       p.row_index - q.row_index AS backlog
FROM c p JOIN c q ON p.gen_id = q.gen_id AND p.second = q.second
WHERE p.role = 'producer' AND q.role = 'consumer'
"""


#: Rows that may wait in a generator's queue before its rate counts as too high.
SUSTAINABLE_BACKLOG = 10_000


def instance_backlog(gen_stats: DataFrame) -> DataFrame:
    """``run_id, gen_id, second, produced, sent``: for each second with producer rows, what had been sent by then."""
    instance = ["run_id", "gen_id"]
    c = counters(gen_stats, (*instance, "role", "second"))
    produced = c.where("role = 'producer'").select(*instance, "second", F.col("row_index").alias("produced"))
    so_far = Window.partitionBy(*instance).orderBy("second").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sent = c.where("role = 'consumer'").select(*instance, "second", F.max("row_index").over(so_far).alias("sent"))
    return latest_before(produced, sent, instance, "second", ["sent"]).withColumn("sent", F.coalesce("sent", F.lit(0)))


def sustainable_rate(gen_stats: DataFrame, runs: DataFrame, limit: int = SUSTAINABLE_BACKLOG) -> DataFrame:
    """Per run, the highest rate of any instance whose queue never held more than ``limit`` rows."""
    backlog = F.col("produced") - F.col("sent")
    span = F.max("second") - F.min("second")
    instances = (instance_backlog(gen_stats).groupBy("run_id", "gen_id")
                 .agg(F.max(backlog).alias("max_backlog"), F.when(span > 0, F.max("produced") / span).alias("rate"))
                 .withColumn("sustained", F.col("max_backlog") <= limit))
    per_run = instances.groupBy("run_id").agg(
        F.count("*").alias("instances"), F.count_if("sustained").alias("sustained_instances"),
        F.max("max_backlog").alias("max_backlog"), F.max(F.when(F.col("sustained"), F.col("rate"))).alias("max_sustained_rate"))
    return (per_run.join(runs.select("run_id", "engine", "usecase"), "run_id", "left")
                   .select("run_id", "engine", "usecase", "instances", "sustained_instances", "max_backlog", "max_sustained_rate"))


def sustainable_rate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the highest rate at which a generator sent without its queue growing beyond the limit."""
    return sustainable_rate(load_table(spark, tables_dir, "gen_stats"), load_table(spark, tables_dir, "bench_runs"))


SUSTAINABLE_RATE_REPORT_SQL = """
WITH c AS (SELECT run_id, gen_id, role, second, max(row_index) AS v FROM gen_stats WHERE row_index IS NOT NULL GROUP BY ALL),
p AS (SELECT p.run_id, p.gen_id, p.second, p.v AS produced, coalesce(max(q.v), 0) AS sent
      FROM c p LEFT JOIN c q ON q.role = 'consumer' AND q.run_id = p.run_id AND q.gen_id = p.gen_id AND q.second <= p.second
      WHERE p.role = 'producer' GROUP BY ALL),
i AS (SELECT run_id, gen_id, max(produced - sent) AS b, max(produced) / nullif(max(second) - min(second), 0) AS rate FROM p GROUP BY ALL)
SELECT i.run_id, any_value(engine) AS engine, any_value(usecase) AS usecase, count(*) AS instances,
       count(*) FILTER (b <= 10000) AS sustained_instances, max(b) AS max_backlog, max(rate) FILTER (b <= 10000) AS max_sustained_rate
FROM i LEFT JOIN bench_runs USING (run_id) GROUP BY i.run_id
"""


def host_series(gen_stats: DataFrame, gen_sources: DataFrame) -> DataFrame:
    """``host, role, second, value``: per host the sum of its instances' counters."""
    hosts = gen_sources.select("source_id", "host")
    c = counters(gen_stats.join(hosts, "source_id"), ("host", "gen_id", "role", "second"))
    return c.groupBy("host", "role", "second").agg(F.sum("row_index").alias("value"))


def generator_stats_export(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write per-host ``second,value`` CSV series per role and read them back.

    One folder per host; writing replaces only the hosts present in this run.
    """
    series = host_series(load_table(spark, tables_dir, "gen_stats"), load_table(spark, tables_dir, "gen_sources"))
    out_path = out_path or work_path(spark, "generator-stats")
    write_metrics(series, out_path, by=["host", "role"])
    return _read_metrics(spark, out_path).select("host", "role", "second", "value")


def _read_metrics(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.option("header", "true").schema("second long, value long, host string, role string")
                 .csv(path))


GENERATOR_STATS_EXPORT_SQL = """
WITH s AS (SELECT DISTINCT g.*, h.host FROM gen_stats g JOIN gen_sources h USING (source_id)
           WHERE g.row_index IS NOT NULL),
c AS (SELECT host, gen_id, role, second, max(row_index) AS row_index FROM s GROUP BY ALL)
SELECT host, role, second, sum(row_index)::BIGINT AS value FROM c GROUP BY ALL
"""
