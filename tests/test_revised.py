import os

import pytest
from tidewatch.streaming import revised


def test_late_events_revise_what_was_published(spark):
    settings = spark.createDataFrame([(1, 1000, 500)], "run_id long, L long, S long")
    first = spark.createDataFrame([(1, 0, "a", 6.0, 2)], "run_id long, window_start_ms long, key string, first_total double, first_n long")
    events = spark.createDataFrame([(1, "a", 9.0, 100, 1500, True), (1, "b", 1.0, 600, 1700, True), (1, "a", 1.0, 2900, 2900, False)],
                                   "run_id long, key string, price double, ts_ms long, ingest_ms long, late boolean")
    got = sorted(map(tuple, revised.revised_results(first, events, settings).collect()))
    assert got == [(1, -500, 500, "a", None, 0, 9.0, 1, 1500), (1, 0, 1000, "a", 3.0, 2, 5.0, 3, 1500), (1, 0, 1000, "b", None, 0, 1.0, 1, 1700)]
