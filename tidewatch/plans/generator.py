"""Jobs over generated events: the data set, its wire lines and timing benchmarks.

They read only ``gen_sources`` (the endpoint list) and generate 900,000
events per endpoint on the cluster, so their size is set by the generator
settings, not by the captured tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.operators import joins, windows
from tidewatch.plans.common import source_sides
from tidewatch.sources import generator as gen
from tidewatch.sources.tables import load_table

LENGTH_MS = 8000
SLIDE_MS = 2000


def _generated(spark: SparkSession, tables_dir: str, with_ts: bool = True) -> DataFrame:
    events = gen.generate_events(load_table(spark, tables_dir, "gen_sources"))
    return gen.burst_timestamps(events) if with_ts else events


def generate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per endpoint: round-robin keys of its slice and seeded uniform prices."""
    return _generated(spark, tables_dir, with_ts=False).select("source_id", "event_id", "key", "price")


def burst_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Burst-paced event times of the generated events."""
    ids = _generated(spark, tables_dir, with_ts=False).select("source_id", "event_id")
    return gen.burst_timestamps(ids).select("source_id", "event_id", "ts_ms")


BURST_TIMESTAMPS_SQL = """
SELECT s.source_id, i AS event_id,
       1777881600000 + ((i // 200000) * 300000 + least(i % 200000, 100000)
                        + greatest(i % 200000 - 100000, 0) * 2) // 2 AS ts_ms
FROM gen_sources s, range(0, 900000) t(i)
"""


def generated_wire_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generated events as the JSON lines each endpoint's profile sends."""
    return gen.wire_lines(_generated(spark, tables_dir)).select("source_id", "event_id", "line")


def synthetic_keyed_window_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed 8 s / 2 s window averages over all generated events, for timing."""
    events = _generated(spark, tables_dir)
    return windows.window_aggregate(events, ["key"], "ts_ms", LENGTH_MS, SLIDE_MS, ingest_col=None)


def synthetic_join_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window join pair counts of generated events, lower ports left, higher right."""
    gen_sources = load_table(spark, tables_dir, "gen_sources")
    events = _generated(spark, tables_dir).join(source_sides(gen_sources), "source_id")
    counts = joins.window_pair_counts(events, ["key"], "ts_ms", LENGTH_MS, SLIDE_MS)
    return counts.select("window_start_ms", "key", "left_n", "right_n", "pairs")
