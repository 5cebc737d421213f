"""The benchmark's workloads, computed per run from the captured feed.

Each benchmark run (a row of ``bench_runs``) names a workload and its
settings. The jobs here compute, for all runs of a workload in one plan, the
results that workload defines, from the run's typed events with arrival time
as the ingest clock:

- keyed aggregation: per run, key and sliding arrival-time window;
- global aggregation: per run and window over all keys;
- windowed join: left and right events with equal key in a shared window;
- keyed aggregation without window state: per tumbling micro-batch;
- dense keyed aggregation: every key seen so far in every window;
- drain: count lines and emit nothing.

Windows that end after a run's last ingest time are left out: they were not
complete when the run stopped. Latencies are taken at the window end.

Run settings travel as columns (joined from the small runs table), so runs
with different window lengths and slides share one plan and one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewatch.functions.parsing import RESULT_FIELD_TYPES, delimited_fields
from tidewatch.functions.timecols import first_window_start, floor_to, gcd
from tidewatch.operators import joins, windows
from tidewatch.operators.events import distinct_lines
from tidewatch.plans.common import EVENTS_SQL, SIDED_EVENTS_SQL, load_events, load_feed, materialize, source_sides
from tidewatch.session import work_path
from tidewatch.sources.sinks import concurrent_writers, write_rolling
from tidewatch.sources.tables import load_table

KEYED = "KeyedWindowedAggregation"
GLOBAL = "GlobalWindowedAggregation"
JOIN = "WindowedJoin"
DRAIN = "DummyConsumer"
USECASES = (KEYED, GLOBAL, JOIN, DRAIN)

AGG_COLUMNS = ["run_id", "window_start_ms", "window_end_ms", "key", "avg_price", "n", "max_ts_ms",
               "ingest_ms", "latency_ms", "processing_latency_ms"]
JOIN_COLUMNS = ["run_id", "window_start_ms", "window_end_ms", "key", "left_line_id", "right_line_id",
                "left_price", "right_price", "max_ts_ms", "ingest_ms", "latency_ms"]
JOIN_RESULT = ", ".join(f"{c} {'string' if c == 'key' else 'double' if c.endswith('price') else 'long'}" for c in JOIN_COLUMNS)


def keyed_runs(runs: DataFrame) -> DataFrame:
    """Keyed runs kept across batches, on engines that emit only active keys."""
    return runs.where((F.col("usecase") == KEYED) & (F.col("engine") != "storm")
                      & F.coalesce(F.col("use_window"), F.lit(True)))


def batch_runs(runs: DataFrame) -> DataFrame:
    """Keyed runs without window state: one result set per micro-batch."""
    return runs.where((F.col("usecase") == KEYED) & (F.col("use_window") == F.lit(False)))


def dense_runs(runs: DataFrame) -> DataFrame:
    """Keyed runs on the engine that emits every key seen so far."""
    return runs.where((F.col("usecase") == KEYED) & (F.col("engine") == "storm"))


def window_settings(runs: DataFrame, length_col: str = "window_ms", slide_col: str = "slide_ms") -> DataFrame:
    """``run_id, L, S, P`` with the pane ``P = gcd(L, S)`` of each run."""
    return runs.select("run_id", F.col(length_col).cast("long").alias("L"),
                       F.col(slide_col).cast("long").alias("S")).withColumn("P", gcd("L", "S"))


def _run_events(events: DataFrame, settings: DataFrame) -> DataFrame:
    return events.join(settings, "run_id")


def _complete_windows(agg: DataFrame) -> DataFrame:
    """Drop windows ending after their run's last ingest time, then add latencies."""
    last = agg.groupBy("run_id").agg(F.max("last_time_ms").alias("_run_last"))
    kept = agg.join(last, "run_id").where(F.col("window_end_ms") <= F.col("_run_last"))
    return windows.with_latency(kept)


def _aggregate_runs(events: DataFrame, settings: DataFrame, keys) -> DataFrame:
    # the window rows are read twice (run ends, then the cut); writing them once
    # keeps the feed from being parsed and aggregated twice
    agg = materialize(windows.window_aggregate(
        _run_events(events, settings), ["run_id", *keys], "ingest_ms", F.col("L"), F.col("S"),
        pane_ms=F.col("P"), carry_cols=["L", "S", "P"], last_time=True), "run-windows")
    return _complete_windows(agg)


def keyed_window_job_from(events: DataFrame, runs: DataFrame) -> DataFrame:
    out = _aggregate_runs(events, window_settings(keyed_runs(runs)), ["key"])
    return out.select(*AGG_COLUMNS)


def keyed_window_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed workload: per run, key and sliding arrival-time window, mean price, count and latencies."""
    return keyed_window_job_from(load_events(spark, tables_dir), load_table(spark, tables_dir, "bench_runs"))


def global_window_job_from(events: DataFrame, runs: DataFrame) -> DataFrame:
    settings = window_settings(runs.where(F.col("usecase") == GLOBAL))
    out = _aggregate_runs(events, settings, [])
    return out.select(*[c for c in AGG_COLUMNS if c != "key"])


def global_window_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global workload: per run and sliding arrival-time window, over all keys together."""
    return global_window_job_from(load_events(spark, tables_dir), load_table(spark, tables_dir, "bench_runs"))


def batch_keyed_job_from(events: DataFrame, runs: DataFrame) -> DataFrame:
    settings = window_settings(batch_runs(runs), "batch_ms", "batch_ms")
    out = _aggregate_runs(events, settings, ["key"])
    return out.select(*AGG_COLUMNS)


def batch_keyed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed workload without window state: per run, key and micro-batch of arrival time."""
    return batch_keyed_job_from(load_events(spark, tables_dir), load_table(spark, tables_dir, "bench_runs"))


def dense_keyed_window_job_from(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Every key seen so far in every non-empty window, idle keys with count 0.

    Active keys take the window's values. An idle key gets ``n = 0``, null
    mean and ingest time, and the newest event time among its events that
    arrived before the window end. That running maximum is taken over
    per-window partial maxima of each key, never over raw events.
    """
    settings = window_settings(dense_runs(runs))
    # events and window rows each feed several branches: write them once
    ev = materialize(_run_events(events, settings), "dense-events")
    agg = materialize(windows.window_aggregate(ev, ["run_id", "key"], "ingest_ms", F.col("L"), F.col("S"),
                                               pane_ms=F.col("P"), carry_cols=["L", "S", "P"], last_time=True),
                      "dense-windows")
    run_last = agg.groupBy("run_id").agg(F.max("last_time_ms").alias("_run_last"))
    nonempty = (agg.select("run_id", "window_start_ms", "window_end_ms").distinct()
                   .join(run_last, "run_id").where(F.col("window_end_ms") <= F.col("_run_last"))
                   .select("run_id", "window_start_ms", "window_end_ms"))
    # first window whose end lies after each event's arrival, per run and key
    ev = ev.withColumn("_from", first_window_start(F.col("ingest_ms"), F.col("L"), F.col("S")))
    contrib = ev.groupBy("run_id", "key", "_from").agg(F.max("ts_ms").alias("_seen_max"))
    keys_from = contrib.groupBy("run_id", "key").agg(F.min("_from").alias("_first"))
    last_start = (run_last.join(settings, "run_id")
                          .select("run_id", floor_to(F.col("_run_last") - F.col("L"), F.col("S")).alias("_last"), "S"))
    grid = (keys_from.join(last_start, "run_id")
                     .where(F.col("_first") <= F.col("_last"))
                     .select("run_id", "key", F.explode(F.sequence("_first", "_last", "S")).alias("window_start_ms"))
                     .join(nonempty, ["run_id", "window_start_ms"]))
    marks = (grid.select("run_id", "key", "window_start_ms", "window_end_ms", F.lit(None).cast("long").alias("_seen_max"))
             .unionByName(contrib.select("run_id", "key", F.col("_from").alias("window_start_ms"),
                                         F.lit(None).cast("long").alias("window_end_ms"), "_seen_max")))
    so_far = Window.partitionBy("run_id", "key").orderBy("window_start_ms").rangeBetween(Window.unboundedPreceding, 0)
    dense = (marks.withColumn("_newest", F.max("_seen_max").over(so_far))
                  .where(F.col("window_end_ms").isNotNull())
                  .select("run_id", "key", "window_start_ms", "window_end_ms", "_newest"))
    active = agg.select("run_id", "key", "window_start_ms", "avg_price", "n", "max_ts_ms", "ingest_ms")
    out = dense.join(active, ["run_id", "key", "window_start_ms"], "left")
    out = out.select("run_id", "window_start_ms", "window_end_ms", "key", "avg_price",
                     F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                     F.coalesce("max_ts_ms", "_newest").alias("max_ts_ms"), "ingest_ms")
    return windows.with_latency(out).select(*AGG_COLUMNS)


def dense_keyed_window_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense keyed workload: per run and window, every key seen so far, idle keys included."""
    return dense_keyed_window_job_from(load_events(spark, tables_dir), load_table(spark, tables_dir, "bench_runs"))


def join_settings(runs: DataFrame) -> DataFrame:
    """``run_id, L, S, F`` of the join runs: window length, slide and thinning factor."""
    joins_only = runs.where(F.col("usecase") == JOIN)
    return window_settings(joins_only).drop("P").join(joins_only.select("run_id", F.col("join_factor").cast("long").alias("F")), "run_id")


def join_reach(settings: DataFrame) -> int:
    """The longest window of the join runs: arrivals of a pair lie no farther apart."""
    return settings.agg(F.max("L")).first()[0] or 0


def join_run_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Result rows of the join workload from both sides' events with their run's settings, windows cut off by the run's end included."""
    pairs = joins.thinned_window_join(left, right, ["run_id", "key"], "ingest_ms", "ts_ms", "L", "S", "F", ["line_id", "ts_ms", "price", "ingest_ms"])
    return (joins.pair_provenance(pairs).withColumn("window_end_ms", F.col("window_start_ms") + F.col("L"))
                 .withColumn("latency_ms", F.col("window_end_ms") - F.col("max_ts_ms")).select(*JOIN_COLUMNS))


def windowed_join_job_from(events: DataFrame, gen_sources: DataFrame, runs: DataFrame) -> DataFrame:
    """Join workload: pairs in each shared arrival-time window, thinned by the run's factor."""
    ev = materialize(events.join(source_sides(gen_sources), "source_id").join(join_settings(runs), "run_id"), "join-events")
    last = ev.groupBy("run_id").agg(F.max("ingest_ms").alias("_run_last"))
    pairs = join_run_pairs(ev.where(F.col("side") == "left"), ev.where(F.col("side") == "right"))
    return pairs.join(F.broadcast(last), "run_id").where(F.col("window_end_ms") <= F.col("_run_last")).select(*JOIN_COLUMNS)


def windowed_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join workload: per run, equal-key pairs in shared arrival-time windows, thinned by the run's factor."""
    return windowed_join_job_from(load_events(spark, tables_dir), load_table(spark, tables_dir, "gen_sources"),
                                  load_table(spark, tables_dir, "bench_runs"))


def join_run_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per join run, arrival-time window and key: pairs formed before thinning."""
    events = load_events(spark, tables_dir)
    runs = load_table(spark, tables_dir, "bench_runs")
    settings = window_settings(runs.where(F.col("usecase") == JOIN))
    ev = materialize(events.join(source_sides(load_table(spark, tables_dir, "gen_sources")), "source_id")
                           .join(settings, "run_id"), "pair-count-events")
    counts = joins.window_pair_counts(ev, ["key"], "ingest_ms", F.col("L"), F.col("S"),
                                      partition_cols=["run_id"], pane_ms=F.col("P"))
    run_last = ev.groupBy("run_id").agg(F.max("ingest_ms").alias("_run_last"))
    counts = (counts.join(settings.select("run_id", "L"), "run_id").join(run_last, "run_id")
                    .where(F.col("window_start_ms") + F.col("L") <= F.col("_run_last")))
    return counts.select("run_id", "window_start_ms", "key", "left_n", "right_n", "pairs")


def drain_job_from(feed: DataFrame, runs: DataFrame) -> DataFrame:
    drains = runs.where(F.col("usecase") == DRAIN).select("run_id")
    counts = distinct_lines(feed, ("line_id", "run_id")).groupBy("run_id").agg(F.count(F.lit(1)).alias("lines_read"))
    return (drains.join(counts, "run_id", "left")
                  .select("run_id", F.coalesce("lines_read", F.lit(0)).cast("long").alias("lines_read")))


def drain_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest-ceiling workload: per drain run, the number of distinct lines read."""
    return drain_job_from(load_feed(spark, tables_dir), load_table(spark, tables_dir, "bench_runs"))


def checked_runs(runs: DataFrame) -> DataFrame:
    """The runs table, failing the job on a usecase name no workload has."""
    known = F.col("usecase").isin(*USECASES)
    return runs.withColumn(
        "usecase",
        F.when(known, F.col("usecase"))
         .otherwise(F.raise_error(F.concat(F.lit("unknown usecase: "), F.coalesce(F.col("usecase"), F.lit("null"))))))


def aggregation_results(events: DataFrame, runs: DataFrame) -> dict[str, DataFrame]:
    """By workload name, the result rows of all runs that compute averages; each run is in one of them at most."""
    return {
        "keyed_window": keyed_window_job_from(events, runs),
        # a storm run is dense whatever its window setting, so it is not also a batch run
        "batch_keyed": batch_keyed_job_from(events, runs.where(F.col("engine") != "storm")),
        "dense_keyed_window": dense_keyed_window_job_from(events, runs),
        "global_window": global_window_job_from(events, runs),
    }


def workload_results(spark: SparkSession, tables_dir: str, root: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The runs table, and by workload name the result rows of all runs that run it. ``root`` holds what they share."""
    # record the dispatch table first, which fails the job on an unknown usecase
    checked_runs(load_table(spark, tables_dir, "bench_runs")).write.mode("overwrite").parquet(f"{root}/_runs")
    runs = spark.read.parquet(f"{root}/_runs")
    # parse the feed once: every workload reads the typed events from this table
    load_events(spark, tables_dir).write.mode("overwrite").parquet(f"{root}/_events")
    events = spark.read.parquet(f"{root}/_events")
    joined = windowed_join_job_from(events, load_table(spark, tables_dir, "gen_sources"), runs)
    return runs, aggregation_results(events, runs) | {"windowed_join": joined}


def benchmark_dispatch(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Run each run's workload, chosen by its usecase, and count the result rows per run.

    Each workload's rows are written to ``out_path/<workload>/run_id=<id>``,
    one folder per run; the counts are read back from what was written.
    """
    root = out_path or work_path(spark, "dispatch")
    runs, outputs = workload_results(spark, tables_dir, root)
    counts = None
    for name, df in outputs.items():
        with concurrent_writers(spark):
            df.write.mode("overwrite").partitionBy("run_id").parquet(f"{root}/{name}")
        c = spark.read.parquet(f"{root}/{name}").groupBy("run_id").agg(F.count(F.lit(1)).alias("result_rows"))
        counts = c if counts is None else counts.unionByName(c)
    base = runs.select("run_id", "usecase")
    return (base.join(counts, "run_id", "left")
                .select("run_id", "usecase", F.coalesce("result_rows", F.lit(0)).cast("long").alias("result_rows")))


# Row limit per result file of the rolling writer.
ROLLING_MAX_RECORDS = 10000
ROLLING_COLUMNS = ["key", "latency_ms", "max_ts_ms", "avg_price", "n", "ingest_ms"]


def write_rolling_results(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write keyed results as comma-delimited files, one folder per run, and read them back."""
    out_path = out_path or work_path(spark, "rolling-results")
    write_rolling(keyed_window_job(spark, tables_dir), out_path, ROLLING_COLUMNS, ROLLING_MAX_RECORDS)
    back = spark.read.schema("value string, run_id long").text(out_path)
    return back.select("run_id", *delimited_fields("value", {c: RESULT_FIELD_TYPES[c] for c in ROLLING_COLUMNS}))


def wall_clock_latency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed workload with latency read from the wall clock when results are produced.

    This is how the engines under test measure it: emit time is the clock at
    which the result is computed, so latency includes the job's own run time
    as well as the wait for the window to close.
    """
    out = keyed_window_job(spark, tables_dir)
    emit = F.unix_millis(F.current_timestamp())
    return (out.withColumn("emit_ms", emit)
               .withColumn("latency_ms", F.col("emit_ms") - F.col("max_ts_ms"))
               .withColumn("processing_latency_ms", F.col("emit_ms") - F.col("ingest_ms")))


def _window_job_sql(run_filter: str, keys: str, length: str = "window_ms", slide: str = "slide_ms") -> str:
    """DuckDB text of a windowed aggregation per run over arrival time."""
    key_sel = f"{keys}, " if keys else ""
    return "WITH " + EVENTS_SQL + f""",
r AS (SELECT run_id, {length} AS L, {slide} AS S FROM bench_runs WHERE {run_filter}),
w AS (SELECT e.*, r.L, r.S, (floor(e.ingest_ms / r.S)::BIGINT - i) * r.S AS ws
      FROM events e JOIN r USING (run_id), range(0, 64) t(i)
      WHERE (floor(e.ingest_ms / r.S)::BIGINT - i) * r.S + r.L > e.ingest_ms),
last AS (SELECT run_id, max(ingest_ms) AS last FROM events GROUP BY run_id),
a AS (SELECT run_id, ws, {key_sel}L, avg(price) AS avg_price, count(*) AS n, max(ts_ms) AS max_ts_ms,
             arg_max(ingest_ms, ts_ms::HUGEINT * 1000000000000000 + ingest_ms) AS ingest_ms
      FROM w GROUP BY run_id, ws, {key_sel}L)
SELECT run_id, ws AS window_start_ms, ws + L AS window_end_ms, {key_sel}avg_price, n, max_ts_ms, ingest_ms,
       ws + L - max_ts_ms AS latency_ms, ws + L - ingest_ms AS processing_latency_ms
FROM a JOIN last USING (run_id) WHERE ws + L <= last
"""


KEYED_WINDOW_JOB_SQL = _window_job_sql(
    "usecase = 'KeyedWindowedAggregation' AND engine <> 'storm' AND coalesce(use_window, true)", "key")
GLOBAL_WINDOW_JOB_SQL = _window_job_sql("usecase = 'GlobalWindowedAggregation'", "")
BATCH_KEYED_JOB_SQL = _window_job_sql(
    "usecase = 'KeyedWindowedAggregation' AND use_window = false", "key", "batch_ms", "batch_ms")

DENSE_KEYED_WINDOW_JOB_SQL = "WITH " + EVENTS_SQL + """,
r AS (SELECT run_id, window_ms AS L, slide_ms AS S FROM bench_runs
      WHERE usecase = 'KeyedWindowedAggregation' AND engine = 'storm'),
re AS (SELECT e.*, r.L, r.S FROM events e JOIN r USING (run_id)),
w AS (SELECT e.*, (floor(e.ingest_ms / e.S)::BIGINT - i) * e.S AS ws FROM re e, range(0, 64) t(i)
      WHERE (floor(e.ingest_ms / e.S)::BIGINT - i) * e.S + e.L > e.ingest_ms),
last AS (SELECT run_id, max(ingest_ms) AS last FROM re GROUP BY run_id),
act AS (SELECT run_id, ws, key, avg(price) AS avg_price, count(*) AS n, max(ts_ms) AS max_ts_ms,
               arg_max(ingest_ms, ts_ms::HUGEINT * 1000000000000000 + ingest_ms) AS ingest_ms
        FROM w GROUP BY run_id, ws, key),
nonempty AS (SELECT DISTINCT w.run_id, w.ws, w.L FROM w JOIN last USING (run_id) WHERE w.ws + w.L <= last.last),
grid AS (SELECT n.run_id, n.ws, n.L, e.key, max(e.ts_ms) AS newest
         FROM nonempty n JOIN re e ON e.run_id = n.run_id AND e.ingest_ms < n.ws + n.L
         GROUP BY n.run_id, n.ws, n.L, e.key)
SELECT g.run_id, g.ws AS window_start_ms, g.ws + g.L AS window_end_ms, g.key, a.avg_price,
       coalesce(a.n, 0)::BIGINT AS n, coalesce(a.max_ts_ms, g.newest) AS max_ts_ms, a.ingest_ms,
       g.ws + g.L - coalesce(a.max_ts_ms, g.newest) AS latency_ms, g.ws + g.L - a.ingest_ms AS processing_latency_ms
FROM grid g LEFT JOIN act a ON a.run_id = g.run_id AND a.ws = g.ws AND a.key = g.key
"""

_JOIN_RUN_WINDOWS_SQL = SIDED_EVENTS_SQL + """,
r AS (SELECT run_id, window_ms AS L, slide_ms AS S, join_factor AS F FROM bench_runs WHERE usecase = 'WindowedJoin'),
re AS (SELECT s.*, r.L, r.S, r.F FROM sided s JOIN r USING (run_id)),
last AS (SELECT run_id, max(ingest_ms) AS last FROM re GROUP BY run_id),
w AS (SELECT e.*, (floor(e.ingest_ms / e.S)::BIGINT - i) * e.S AS ws FROM re e, range(0, 64) t(i)
      WHERE (floor(e.ingest_ms / e.S)::BIGINT - i) * e.S + e.L > e.ingest_ms),
wl AS (SELECT w.* FROM w JOIN last USING (run_id) WHERE w.ws + w.L <= last.last)"""

WINDOWED_JOIN_JOB_SQL = "WITH " + _JOIN_RUN_WINDOWS_SQL + """
SELECT * FROM (
  SELECT l.run_id, l.ws AS window_start_ms, l.ws + l.L AS window_end_ms, l.key,
         l.line_id AS left_line_id, r.line_id AS right_line_id, l.price AS left_price, r.price AS right_price,
         greatest(l.ts_ms, r.ts_ms) AS max_ts_ms,
         CASE WHEN l.ts_ms >= r.ts_ms THEN l.ingest_ms ELSE r.ingest_ms END AS ingest_ms,
         l.ws + l.L - greatest(l.ts_ms, r.ts_ms) AS latency_ms, l.F
  FROM wl l JOIN wl r ON l.run_id = r.run_id AND l.ws = r.ws AND l.key = r.key
  WHERE l.side = 'left' AND r.side = 'right')
WHERE ((max_ts_ms % F) + F) % F = 0
"""
WINDOWED_JOIN_JOB_SQL = WINDOWED_JOIN_JOB_SQL.replace("SELECT * FROM (", "SELECT run_id, window_start_ms, "
    "window_end_ms, key, left_line_id, right_line_id, left_price, right_price, max_ts_ms, ingest_ms, latency_ms FROM (", 1)

JOIN_RUN_PAIR_COUNTS_SQL = "WITH " + _JOIN_RUN_WINDOWS_SQL + """,
c AS (SELECT run_id, ws, key, side, count(*) AS n FROM wl GROUP BY ALL)
SELECT l.run_id, l.ws AS window_start_ms, l.key, l.n AS left_n, r.n AS right_n, l.n * r.n AS pairs
FROM c l JOIN c r ON l.run_id = r.run_id AND l.ws = r.ws AND l.key = r.key
WHERE l.side = 'left' AND r.side = 'right'
"""

DRAIN_JOB_SQL = """
SELECT b.run_id, coalesce(c.n, 0)::BIGINT AS lines_read FROM bench_runs b
LEFT JOIN (SELECT run_id, count(DISTINCT line_id) AS n FROM feed_lines GROUP BY run_id) c USING (run_id)
WHERE b.usecase = 'DummyConsumer'
"""

def _count_sql(sql: str) -> str:
    return f"SELECT run_id, count(*) AS c FROM ({sql}) GROUP BY run_id"


BATCH_RUNS_ONLY_SQL = _window_job_sql(
    "usecase = 'KeyedWindowedAggregation' AND use_window = false AND engine <> 'storm'", "key",
    "batch_ms", "batch_ms")

BENCHMARK_DISPATCH_SQL = "WITH counts AS (" + " UNION ALL ".join(
    _count_sql(q) for q in (KEYED_WINDOW_JOB_SQL, BATCH_RUNS_ONLY_SQL, DENSE_KEYED_WINDOW_JOB_SQL,
                            GLOBAL_WINDOW_JOB_SQL, WINDOWED_JOIN_JOB_SQL)) + """)
SELECT b.run_id, b.usecase, coalesce(sum(c.c), 0)::BIGINT AS result_rows
FROM bench_runs b LEFT JOIN counts c USING (run_id) GROUP BY b.run_id, b.usecase
"""

WRITE_ROLLING_RESULTS_SQL = "SELECT run_id, key, latency_ms, max_ts_ms, avg_price, n, ingest_ms FROM (" + \
    KEYED_WINDOW_JOB_SQL + ")"
