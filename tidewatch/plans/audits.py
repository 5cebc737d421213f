"""Reports for choosing settings and trusting results: windows under every setting in use, and events lost or counted twice."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.timecols import floor_to, window_starts
from tidewatch.operators import quantiles
from tidewatch.plans.common import EVENTS_SQL, load_events, materialize
from tidewatch.plans.results import RESULT_MERGE_JOB_SQL
from tidewatch.plans.workloads import (
    BATCH_RUNS_ONLY_SQL,
    DENSE_KEYED_WINDOW_JOB_SQL,
    GLOBAL,
    GLOBAL_WINDOW_JOB_SQL,
    KEYED,
    KEYED_WINDOW_JOB_SQL,
    aggregation_results,
    checked_runs,
)
from tidewatch.sources.results import load_results
from tidewatch.sources.tables import load_table


def window_sweep(events: DataFrame, settings: list[tuple[int, int]]) -> DataFrame:
    """Per run and window setting (length and slide): number of keyed results, their mean count and latency percentiles.

    Events are combined once, into panes that all settings share; each setting then builds its windows from these panes. A
    run too short for any complete window has 0 results and nulls.
    """
    pane = math.gcd(*[ms for setting in settings for ms in setting]) or 1
    panes = materialize(events.groupBy("run_id", "key", floor_to("ingest_ms", pane).alias("pane")).agg(
        F.count("*").alias("n"), F.max("ts_ms").alias("max_ts_ms"), F.max("ingest_ms").alias("last_ms")), "sweep-panes")
    pairs = F.array(*[F.struct(F.lit(length).alias("window_ms"), F.lit(slide).alias("slide_ms")) for length, slide in settings])
    each = F.inline(pairs.cast("array<struct<window_ms: long, slide_ms: long>>"))
    ends = panes.groupBy("run_id").agg(F.max("last_ms").alias("end_ms"))
    windows = (panes.select("*", each).withColumn("start", F.explode(window_starts("pane", "window_ms", "slide_ms")))
               .groupBy("run_id", "window_ms", "slide_ms", "start", "key")
               .agg(F.sum("n").alias("n"), (F.col("start") + F.col("window_ms") - F.max("max_ts_ms")).alias("latency_ms")))
    by = ["run_id", "window_ms", "slide_ms"]
    results = materialize(windows.join(ends, "run_id").where("start + window_ms <= end_ms").select(*by, "n", "latency_ms"), "sweep-results")
    return (ends.select("run_id", each)
            .join(results.groupBy(*by).agg(F.avg("n").alias("avg_n")), by, "left")
            .join(quantiles.exact_percentiles(results, by, "latency_ms", (50, 95), count_col="results"), by, "left")
            .select(*by, F.coalesce("results", F.lit(0)).cast("long").alias("results"), "avg_n", "p50", "p95"))


def window_setting_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed aggregation of every run under each window setting that any run uses."""
    used = load_table(spark, tables_dir, "bench_runs").where("window_ms is not null and slide_ms is not null")
    settings = used.select(F.col("window_ms").cast("long"), F.col("slide_ms").cast("long")).distinct()
    return window_sweep(load_events(spark, tables_dir), sorted(map(tuple, settings.collect())))


WINDOW_SETTING_SWEEP_SQL = "WITH " + EVENTS_SQL + """,
s AS (SELECT DISTINCT window_ms, slide_ms FROM bench_runs WHERE window_ms IS NOT NULL AND slide_ms IS NOT NULL),
last AS (SELECT run_id, max(ingest_ms) AS last FROM events GROUP BY run_id),
w AS (SELECT e.*, s.*, (floor(ingest_ms / slide_ms)::BIGINT - i) * slide_ms AS ws FROM events e, s, range(0, 64) t(i)
      WHERE (floor(ingest_ms / slide_ms)::BIGINT - i) * slide_ms + window_ms > ingest_ms),
a AS (SELECT run_id, window_ms, slide_ms, count(*) AS n, ws + window_ms - max(ts_ms) AS latency_ms
      FROM w JOIN last USING (run_id) WHERE ws + window_ms <= last GROUP BY run_id, window_ms, slide_ms, ws, key)
SELECT run_id, window_ms, slide_ms, count(a.n) AS results, avg(a.n) AS avg_n,
       quantile_disc(latency_ms, 0.5) AS p50, quantile_disc(latency_ms, 0.95) AS p95
FROM (SELECT run_id, window_ms, slide_ms FROM last, s) LEFT JOIN a USING (run_id, window_ms, slide_ms) GROUP BY ALL
"""


def result_coverage(expected: DataFrame, found: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run, how often its written results count events, against how often they should.

    ``expected`` and ``found`` hold ``run_id, key, n``. Both are summed per key before they meet, so no row has to match another.
    A key counts as present where some row counts an event for it. Keys mean nothing for runs over all keys together.
    """
    counts = expected.select("run_id", "key", F.col("n").alias("expected"), F.lit(None).cast("long").alias("counted")).unionByName(
        found.select("run_id", "key", F.lit(None).cast("long").alias("expected"), F.col("n").alias("counted")))
    keys = counts.groupBy("run_id", "key").agg(
        *[F.sum(c).alias(c) for c in ("expected", "counted")],
        *[F.coalesce(F.max(c) > 0, F.lit(False)).alias(f"in_{c}") for c in ("expected", "counted")])
    totals = keys.groupBy("run_id").agg(
        *[F.sum(c).alias(f"{c}_n") for c in ("expected", "counted")],
        F.count_if(F.expr("in_expected and not in_counted")).alias("missing"), F.count_if(F.expr("in_counted and not in_expected")).alias("unknown"))
    number = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    keyed = lambda c: F.when(F.col("usecase") != GLOBAL, number(c))
    return (runs.select("run_id", "engine", "usecase").join(totals, "run_id", "left")
            .select("run_id", "engine", "usecase", number("expected_n").alias("expected_n"), number("counted_n").alias("counted_n"),
                    F.when(F.col("expected_n") != 0, number("counted_n") / F.col("expected_n")).alias("coverage"),
                    keyed("missing").alias("missing_keys"), keyed("unknown").alias("unknown_keys")))


def result_coverage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each aggregation run's written results count every event as often as its windows should."""
    runs = checked_runs(load_table(spark, tables_dir, "bench_runs")).where(F.col("usecase").isin(KEYED, GLOBAL))
    results = aggregation_results(materialize(load_events(spark, tables_dir), "audit-events"), runs)
    expected = [df.select("run_id", F.col("key") if "key" in df.columns else F.lit(None).cast("string").alias("key"), "n")
                for df in results.values()]
    return result_coverage(reduce(DataFrame.unionByName, expected), load_results(spark, tables_dir), runs)


RESULT_COVERAGE_AUDIT_SQL = "WITH e AS (" + " UNION ALL ".join(
    f"SELECT run_id, {key} AS key, n FROM ({sql})" for key, sql in
    (("key", KEYED_WINDOW_JOB_SQL), ("key", BATCH_RUNS_ONLY_SQL), ("key", DENSE_KEYED_WINDOW_JOB_SQL), ("NULL", GLOBAL_WINDOW_JOB_SQL))) + """),
f AS (SELECT run_id, key, n FROM (""" + RESULT_MERGE_JOB_SQL + """)),
ek AS (SELECT DISTINCT run_id, key FROM e WHERE n > 0), fk AS (SELECT DISTINCT run_id, key FROM f WHERE n > 0),
r AS (SELECT run_id, engine, usecase,
             (SELECT coalesce(sum(n), 0) FROM e WHERE e.run_id = b.run_id)::BIGINT AS expected_n,
             (SELECT coalesce(sum(n), 0) FROM f WHERE f.run_id = b.run_id)::BIGINT AS counted_n,
             (SELECT count(*) FROM ek ANTI JOIN fk USING (run_id, key) WHERE run_id = b.run_id) AS missing,
             (SELECT count(*) FROM fk ANTI JOIN ek USING (run_id, key) WHERE run_id = b.run_id) AS unknown
      FROM bench_runs b WHERE usecase IN ('KeyedWindowedAggregation', 'GlobalWindowedAggregation'))
SELECT run_id, engine, usecase, expected_n, counted_n,
       CASE WHEN expected_n <> 0 THEN counted_n / expected_n END AS coverage,
       CASE WHEN usecase LIKE 'Keyed%' THEN missing END AS missing_keys, CASE WHEN usecase LIKE 'Keyed%' THEN unknown END AS unknown_keys
FROM r
"""
