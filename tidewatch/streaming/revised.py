"""Event-time averages that are published early and revised: a first result soon after each window ends, corrected by late events.

The first result of a window is due one slide after its end and covers what arrived until then. Spark keeps it as a session over
arrival time: each event's session lasts until the window is due, so all sessions of a window end together, and the stream
closes them at that moment and forgets them. Events that come later are not dropped: they form a side table from which results
are revised, however late they are.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.timecols import first_window_start, floor_to, window_starts
from tidewatch.plans.common import EVENTS_SQL
from tidewatch.plans.workloads import keyed_runs, window_settings
from tidewatch.session import work_path
from tidewatch.sources.tables import load_table
from tidewatch.streaming import jobs
from tidewatch.streaming import replay as rp

_WINDOW = ["run_id", "window_start_ms", "key"]


def _placed(events: DataFrame, settings: DataFrame) -> DataFrame:
    """Events in each of their event-time windows, with the time at which the window's first result is due."""
    return (events.join(settings, "run_id").withColumn("window_start_ms", F.explode(window_starts("ts_ms", "L", "S")))
            .withColumn("due_ms", F.col("window_start_ms") + F.col("L") + F.col("S")))


def first_results(events: DataFrame, settings: DataFrame) -> DataFrame:
    """Sum and count of each window and key over the events that arrive before the result is due, emitted once it is due.

    Arrival is rounded down to a step that divides every due time, so that events of a step are added up before they are shuffled.
    """
    step = math.gcd(*[ms for row in settings.select("L", "S").distinct().dropna().collect() for ms in row]) or 1
    slot = floor_to("ingest_ms", F.lit(step))
    timed = events.withColumn("recv_time", F.timestamp_millis(slot)).withWatermark("recv_time", "0 seconds")
    wait = F.concat((F.col("due_ms") - slot).cast("string"), F.lit(" milliseconds"))
    return (_placed(timed, settings).where("ingest_ms < due_ms")
            .groupBy(*_WINDOW, F.session_window("recv_time", wait))
            .agg(F.sum("price").alias("first_total"), F.count("*").alias("first_n")).drop("session_window"))


def late_events(events: DataFrame, settings: DataFrame) -> DataFrame:
    """The events that arrived when the first result of one of their windows was already due."""
    missed = first_window_start("ts_ms", "L", "S") + F.col("L") + F.col("S") <= F.col("ingest_ms")
    return events.join(settings, "run_id").where(missed).select(*events.columns)


def revised_results(first: DataFrame, events: DataFrame, settings: DataFrame) -> DataFrame:
    """Published results beside their present values, which take in the late events among ``events``.

    Windows that were not due when their run ended are left out.
    """
    ends = events.groupBy("run_id").agg(F.max("ingest_ms").alias("end_ms"))
    late = (_placed(events.where("late"), settings).where("ingest_ms >= due_ms").groupBy(*_WINDOW)
            .agg(F.sum("price").alias("late_total"), F.count("*").alias("late_n"), F.max("ingest_ms").alias("late_ms")))
    zero = lambda c: F.coalesce(c, F.lit(0))
    due = F.col("window_start_ms") + F.col("L") + F.col("S")
    n = zero("first_n") + zero("late_n")
    return (first.join(late, _WINDOW, "full").join(settings, "run_id").join(ends, "run_id").where(due <= F.col("end_ms"))
            .select("run_id", "window_start_ms", (F.col("window_start_ms") + F.col("L")).alias("window_end_ms"), "key",
                    (F.col("first_total") / F.col("first_n")).alias("first_avg_price"), zero("first_n").alias("first_n"),
                    ((zero("first_total") + zero("late_total")) / n).alias("avg_price"), n.alias("n"),
                    F.coalesce("late_ms", due).alias("settled_ms")))


def run_revised(spark: SparkSession, tables_dir: str, replay: rp.Replay, root: str) -> DataFrame:
    """Run (or resume) the job over what has been released, and return all results with their revisions so far.

    Lines are typed into ``root/lines``, with bad ones in a folder of their own. From the events there, first results are appended to
    ``root/first`` and late events to ``root/late``.
    """
    settings = window_settings(keyed_runs(load_table(spark, tables_dir, "bench_runs"))).drop("P")
    events = jobs.ingest(spark, replay, root)
    late, first = late_events(events, settings), first_results(events, settings)
    side = jobs.start_available(late, f"{root}/late", f"{root}/checkpoints/late")
    try:
        jobs.run_available(first, f"{root}/first", f"{root}/checkpoints/first")
    finally:
        jobs.finish(side)
    read = lambda name, df: spark.read.schema(df.schema).parquet(f"{root}/{name}")
    # all events tell when their runs ended, and only those of the side table revise results
    seen = jobs.typed_lines(spark, root).where("ok").select(*events.columns, F.lit(False).alias("late"))
    return revised_results(read("first", first), seen.unionByName(read("late", late).withColumn("late", F.lit(True))), settings)


def revised_window_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Keyed event-time averages of every keyed run: what was published first, and what late events made of it."""
    root = root or work_path(spark, "revised-windows")
    return run_revised(spark, tables_dir, jobs.feed_replay(spark, tables_dir, root), root)


REVISED_WINDOW_JOB_SQL = "WITH " + EVENTS_SQL + """,
r AS (SELECT run_id, window_ms AS L, slide_ms AS S FROM bench_runs
      WHERE usecase = 'KeyedWindowedAggregation' AND engine <> 'storm' AND coalesce(use_window, true)),
last AS (SELECT run_id, max(ingest_ms) AS last FROM events GROUP BY run_id),
w AS (SELECT e.*, L, (floor(ts_ms / S)::BIGINT - i) * S AS ws, ws + L + S AS due FROM events e JOIN r USING (run_id), range(0, 64) t(i)
      WHERE (floor(ts_ms / S)::BIGINT - i) * S + L > ts_ms)
SELECT run_id, ws AS window_start_ms, ws + L AS window_end_ms, key,
       avg(price) FILTER (ingest_ms < due) AS first_avg_price, count(*) FILTER (ingest_ms < due) AS first_n,
       avg(price) AS avg_price, count(*) AS n, coalesce(max(ingest_ms) FILTER (ingest_ms >= due), due) AS settled_ms
FROM w JOIN last USING (run_id) WHERE due <= last GROUP BY run_id, ws, L, due, key
"""
