import glob
import os

import duckdb
import numpy as np
import pytest
from tidewatch.streaming import replay as rp

FOLDER = os.environ.get("STREAM_TEST_FOLDER", "sf0.01")


def _feed(spark, tables, rows):
    """Feed lines made up for the test: (line_id, run_id, recv_ms, ts_ms)."""
    lines = [(i, run, 1, recv, '{"key":"AF","value":"%d","ts":"%d"}' % (i, ts)) for i, run, recv, ts in rows]
    spark.createDataFrame(lines, "line_id long, run_id long, source_id long, recv_ms long, line string") \
         .write.parquet(f"{tables}/feed_lines.parquet")


def test_lateness_is_measured_behind_earlier_arrivals(spark):
    rows = [(1, 0, 500), (2, 10, 100), (3, 10, 900), (4, 70_000, 600), (5, 130_000, 950)]
    events = spark.createDataFrame(rows, "line_id long, ingest_ms long, ts_ms long")
    assert rp.largest_lateness(events, "ingest_ms", "line_id", "ts_ms") == 400
    assert rp.largest_lateness(events.limit(0), "ingest_ms", "line_id", "ts_ms") == 0
