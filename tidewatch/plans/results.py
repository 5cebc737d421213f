"""Reports over engine results, latency-sink samples and the runs table.

Each job reads ``result_lines``, ``latency_lines`` and ``bench_runs`` from
``tables_dir``. The ``*_SQL`` constants state the same results for DuckDB and
are used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.parsing import is_committed_path, latency_value
from tidewatch.functions.timecols import floor_div
from tidewatch.operators import quantiles
from tidewatch.plans.event_time import exact_percentiles_sql
from tidewatch.session import work_path
from tidewatch.sources.results import dropped_result_lines, load_results, merge_results, typed_result_lines
from tidewatch.sources.tables import load_table, union_sources


PERCENTILES = [quantiles.percentile_name(p) for p in quantiles.DEFAULT_PERCENTS]


def _sql_long(x: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') THEN TRY_CAST(trim({x}) AS BIGINT) END"


def _sql_double(x: str) -> str:
    return f"TRY_CAST(trim({x}) AS DOUBLE)"


# DuckDB text of the committed, typed result lines of every run.
RESULTS_SQL = rf"""
committed AS (
  SELECT r.run_id, b.engine, b.usecase,
         CASE WHEN b.usecase = 'WindowedJoin' THEN 'join_tuple'
              WHEN b.engine = 'storm' THEN 'aggregate_csv' ELSE 'aggregate_tuple' END AS layout,
         regexp_replace(replace(replace(r.line, '(', ''), ')', ''), '\r+$', '') AS t
  FROM result_lines r JOIN bench_runs b USING (run_id)
  WHERE NOT list_contains(string_split(r.path, '/'), '_temporary')
),
split AS (SELECT *, string_split(t, ',') AS f FROM committed WHERE trim(t) <> ''),
typed AS (
  SELECT run_id, engine, usecase, layout, len(f) AS nf, t,
    CASE WHEN layout <> 'join_tuple' THEN f[1] END AS key,
    {_sql_long("CASE WHEN layout = 'join_tuple' THEN f[1] ELSE f[2] END")} AS latency_ms,
    {_sql_double("CASE layout WHEN 'aggregate_tuple' THEN f[3] WHEN 'aggregate_csv' THEN f[4] END")} AS avg_price,
    {_sql_long("CASE layout WHEN 'aggregate_tuple' THEN f[4] WHEN 'aggregate_csv' THEN f[5] END")} AS n,
    {_sql_long("CASE layout WHEN 'join_tuple' THEN f[2] WHEN 'aggregate_tuple' THEN f[5] ELSE f[3] END")} AS max_ts_ms,
    {_sql_long("CASE WHEN layout = 'join_tuple' THEN f[3] ELSE f[6] END")} AS ingest_ms
  FROM split
),
results AS (
  SELECT run_id, engine, usecase, layout, key, latency_ms, avg_price, n, max_ts_ms, ingest_ms, t FROM typed
  WHERE nf = CASE WHEN layout = 'join_tuple' THEN 3 ELSE 6 END
    AND latency_ms IS NOT NULL AND max_ts_ms IS NOT NULL AND ingest_ms IS NOT NULL
    AND (layout = 'join_tuple' OR (avg_price IS NOT NULL AND n IS NOT NULL))
)"""


def result_merge_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Merge committed result lines of all runs into one typed table.

    The table is written as Parquet to ``out_path`` (a fresh folder under the
    checkpoint root by default) with the per-run counts of dropped lines
    beside it in ``out_path/_dropped``; the written table is returned.
    """
    lines = load_table(spark, tables_dir, "result_lines")
    runs = load_table(spark, tables_dir, "bench_runs")
    out_path = out_path or work_path(spark, "merged-results")
    merge_results(lines, runs).write.mode("overwrite").parquet(f"{out_path}/table")
    dropped_result_lines(lines, runs).write.mode("overwrite").parquet(f"{out_path}/_dropped")
    return spark.read.parquet(f"{out_path}/table")


RESULT_MERGE_JOB_SQL = "WITH " + RESULTS_SQL + """
SELECT run_id, layout, key, latency_ms, avg_price, n, max_ts_ms, ingest_ms FROM results
"""


def result_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: exact 5th to 95th latency percentiles over committed results."""
    results = load_results(spark, tables_dir)
    return quantiles.exact_percentiles(results, ["run_id"], "latency_ms")


RESULT_LATENCY_REPORT_SQL = "WITH " + RESULTS_SQL + exact_percentiles_sql("results", "run_id", "latency_ms")


def result_latency_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: latency percentiles from a mergeable sketch, rank error at most n/10000."""
    results = load_results(spark, tables_dir)
    return quantiles.approx_percentiles(results, ["run_id"], "latency_ms")


def latency_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: mean latency split into time before ingest and processing after it."""
    results = load_results(spark, tables_dir)
    emit = F.col("max_ts_ms") + F.col("latency_ms")
    return (results.groupBy("run_id")
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.avg("latency_ms").alias("avg_latency_ms"),
                        F.avg(emit - F.col("ingest_ms")).alias("avg_processing_latency_ms"),
                        F.avg(F.col("ingest_ms") - F.col("max_ts_ms")).alias("avg_ingest_delay_ms")))


LATENCY_BREAKDOWN_SQL = "WITH " + RESULTS_SQL + """
SELECT run_id, count(*) AS n, avg(latency_ms) AS avg_latency_ms,
       avg(max_ts_ms + latency_ms - ingest_ms) AS avg_processing_latency_ms,
       avg(ingest_ms - max_ts_ms) AS avg_ingest_delay_ms
FROM results GROUP BY run_id
"""


def engine_latency_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per engine and workload: runs, results, exact median and 95th percentile, mean latency."""
    runs = load_table(spark, tables_dir, "bench_runs").select("run_id", "engine", "usecase")
    results = load_results(spark, tables_dir).join(runs, "run_id")
    per_run = (results.groupBy("engine", "usecase", "run_id")
                      .agg(F.count(F.lit(1)).alias("_n"), F.sum("latency_ms").alias("_sum")))
    totals = (per_run.groupBy("engine", "usecase")
                     .agg(F.count(F.lit(1)).alias("runs"),
                          (F.sum("_sum") / F.sum("_n")).alias("avg_latency_ms")))
    pct = quantiles.exact_percentiles(results, ["engine", "usecase"], "latency_ms", (50, 95), ["p50", "p95"])
    return (totals.join(pct, ["engine", "usecase"])
                  .select("engine", "usecase", "runs", "n", "p50", "p95", "avg_latency_ms"))


ENGINE_LATENCY_COMPARISON_SQL = "WITH " + RESULTS_SQL + """
SELECT engine, usecase, count(DISTINCT run_id) AS runs, count(*) AS n,
       quantile_disc(latency_ms, 0.5) AS p50, quantile_disc(latency_ms, 0.95) AS p95,
       avg(latency_ms) AS avg_latency_ms
FROM results GROUP BY engine, usecase
"""


def key_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and key: result count, exact median and 95th percentile, and worst latency."""
    results = load_results(spark, tables_dir).where(F.col("layout") != "join_tuple")
    pct = quantiles.exact_percentiles(results, ["run_id", "key"], "latency_ms", (50, 95), ["p50", "p95"])
    worst = results.groupBy("run_id", "key").agg(F.max("latency_ms").alias("max_latency_ms"))
    return pct.join(worst, ["run_id", "key"]).select("run_id", "key", "n", "p50", "p95", "max_latency_ms")


KEY_LATENCY_REPORT_SQL = "WITH " + RESULTS_SQL + """
SELECT run_id, key, count(*) AS n, quantile_disc(latency_ms, 0.5) AS p50,
       quantile_disc(latency_ms, 0.95) AS p95, max(latency_ms) AS max_latency_ms
FROM results WHERE layout <> 'join_tuple' GROUP BY run_id, key
"""


def result_rate_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and emit second: committed result rows the engine produced."""
    results = load_results(spark, tables_dir)
    second = floor_div(F.col("max_ts_ms") + F.col("latency_ms"), 1000)
    return results.groupBy("run_id", second.alias("second")).agg(F.count(F.lit(1)).alias("results"))


RESULT_RATE_SERIES_SQL = "WITH " + RESULTS_SQL + """
SELECT run_id, floor((max_ts_ms + latency_ms) / 1000.0)::BIGINT AS second, count(*) AS results
FROM results GROUP BY ALL
"""


def benchmark_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: lines consumed, duration, lines per second, result rows, median and 95th percentile."""
    runs = load_table(spark, tables_dir, "bench_runs").select("run_id", "engine", "usecase")
    lines = (load_table(spark, tables_dir, "feed_lines").select("line_id", "run_id", "recv_ms")
             .dropDuplicates(["line_id"])
             .groupBy("run_id")
             .agg(F.count(F.lit(1)).alias("lines"),
                  (F.max("recv_ms") - F.min("recv_ms")).alias("duration_ms")))
    pct = quantiles.exact_percentiles(load_results(spark, tables_dir), ["run_id"], "latency_ms",
                                      (50, 95), ["p50", "p95"], count_col="result_rows")
    out = runs.join(lines, "run_id", "left").join(pct, "run_id", "left")
    rate = F.when(F.col("duration_ms") != 0, F.col("lines") / (F.col("duration_ms") / F.lit(1000.0)))
    return out.select("run_id", "engine", "usecase",
                      F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
                      "duration_ms", rate.alias("lines_per_second"),
                      F.coalesce("result_rows", F.lit(0)).cast("long").alias("result_rows"),
                      "p50", "p95")


BENCHMARK_SCORECARD_SQL = "WITH " + RESULTS_SQL + """,
l AS (SELECT run_id, count(*) AS lines, max(recv_ms) - min(recv_ms) AS duration_ms
      FROM (SELECT DISTINCT line_id, run_id, recv_ms FROM feed_lines) GROUP BY run_id),
q AS (SELECT run_id, count(*) AS result_rows, quantile_disc(latency_ms, 0.5) AS p50,
             quantile_disc(latency_ms, 0.95) AS p95 FROM results GROUP BY run_id)
SELECT b.run_id, b.engine, b.usecase, coalesce(l.lines, 0)::BIGINT AS lines, l.duration_ms,
       CASE WHEN l.duration_ms <> 0 THEN l.lines / (l.duration_ms / 1000.0) END AS lines_per_second,
       coalesce(q.result_rows, 0)::BIGINT AS result_rows, q.p50, q.p95
FROM bench_runs b LEFT JOIN l USING (run_id) LEFT JOIN q USING (run_id)
"""


def latency_samples(latency_lines: DataFrame) -> DataFrame:
    """``run_id, recv_ms, latency_ms`` of the valid latency-sink lines."""
    return (latency_lines.select("run_id", "recv_ms", latency_value(F.col("line")).alias("latency_ms"))
                         .where(F.col("latency_ms").isNotNull()))


def sink_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: exact percentiles of the latencies the latency sink received."""
    samples = latency_samples(load_table(spark, tables_dir, "latency_lines"))
    return quantiles.exact_percentiles(samples, ["run_id"], "latency_ms")


_LATENCY_SAMPLES_SQL = """
samples AS (
  SELECT run_id, recv_ms, TRY_CAST(trim(line, ' ') AS BIGINT) AS latency_ms FROM latency_lines
  WHERE regexp_full_match(trim(line, ' '), '-?[0-9]+')
)"""

SINK_LATENCY_REPORT_SQL = "WITH " + _LATENCY_SAMPLES_SQL + exact_percentiles_sql("samples", "run_id", "latency_ms")


def latency_rollup(sketches: DataFrame, runs: DataFrame) -> DataFrame:
    """Counts and percentiles per run and minute, per run and per engine, from one latency summary per run and second.

    Runs that ``runs`` does not know have no engine and count for their own rows only.
    """
    tagged = (sketches.join(runs.select("run_id", "engine"), "run_id", "left")
                      .withColumn("minute_start_ms", floor_div(F.col("second"), 60) * 60_000))
    levels = {"minute": ["engine", "run_id", "minute_start_ms"], "run": ["engine", "run_id"], "engine": ["engine"]}
    out = []
    for level, group in levels.items():
        rows = tagged.where("engine is not null") if level == "engine" else tagged
        rows = quantiles.merged_percentiles(rows, group)
        absent = {c: F.lit(None).cast("long") for c in levels["minute"] if c not in group}
        out.append(rows.withColumns({"level": F.lit(level), **absent}).select("level", *levels["minute"], "n", *PERCENTILES))
    return union_sources(out)


def latency_rollup_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store one latency summary per run and second in ``root``, and draw all levels of the report from the summaries."""
    root = root or work_path(spark, "latency-rollup")
    samples = latency_samples(load_table(spark, tables_dir, "latency_lines")).withColumn("second", floor_div(F.col("recv_ms"), 1000))
    quantiles.value_sketches(samples, ["run_id", "second"], "latency_ms").write.mode("overwrite").parquet(f"{root}/seconds")
    return latency_rollup(spark.read.parquet(f"{root}/seconds"), load_table(spark, tables_dir, "bench_runs"))


def result_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: committed result lines, distinct ones, lines written more than once, and uncommitted lines.

    Repeated committed lines and lines left in ``_temporary`` attempt folders
    show what retried or speculative engine tasks cost a run.
    """
    lines = load_table(spark, tables_dir, "result_lines")
    runs = load_table(spark, tables_dir, "bench_runs")
    valid = typed_result_lines(lines, runs).where(F.col("valid"))
    per_text = valid.groupBy("run_id", "_text").agg(F.count(F.lit(1)).alias("_c"))
    committed = (per_text.groupBy("run_id")
                         .agg(F.sum("_c").alias("committed_lines"), F.count(F.lit(1)).alias("distinct_lines")))
    uncommitted = (lines.where(~is_committed_path(F.col("path")))
                        .groupBy("run_id").agg(F.count(F.lit(1)).alias("uncommitted_lines")))
    out = committed.join(uncommitted, "run_id", "full")
    return out.select("run_id",
                      F.coalesce("committed_lines", F.lit(0)).cast("long").alias("committed_lines"),
                      F.coalesce("distinct_lines", F.lit(0)).cast("long").alias("distinct_lines"),
                      (F.coalesce("committed_lines", F.lit(0)) - F.coalesce("distinct_lines", F.lit(0)))
                      .cast("long").alias("repeated_lines"),
                      F.coalesce("uncommitted_lines", F.lit(0)).cast("long").alias("uncommitted_lines"))


RESULT_DUPLICATE_REPORT_SQL = "WITH " + RESULTS_SQL + """,
c AS (SELECT run_id, count(*) AS committed_lines, count(DISTINCT t) AS distinct_lines FROM results GROUP BY run_id),
u AS (SELECT run_id, count(*) AS uncommitted_lines FROM result_lines
      WHERE list_contains(string_split(path, '/'), '_temporary') GROUP BY run_id)
SELECT coalesce(c.run_id, u.run_id) AS run_id, coalesce(c.committed_lines, 0)::BIGINT AS committed_lines,
       coalesce(c.distinct_lines, 0)::BIGINT AS distinct_lines,
       (coalesce(c.committed_lines, 0) - coalesce(c.distinct_lines, 0))::BIGINT AS repeated_lines,
       coalesce(u.uncommitted_lines, 0)::BIGINT AS uncommitted_lines
FROM c FULL OUTER JOIN u ON c.run_id = u.run_id
"""
