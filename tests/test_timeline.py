import pytest

from tidewatch.operators.asof import latest_before
from tidewatch.plans import generator_logs


def test_latest_earlier_value_is_found_across_gaps(spark):
    left = spark.createDataFrame([("a", 1, 0), ("a", 5, 0), ("a", 5, 1), ("a", 9, 0), ("b", 4, 0), ("c", 4, 0)], "k string, t int, x int")
    right = spark.createDataFrame([("a", 2, 20), ("a", 5, 50), ("a", 7, None), ("b", 5, 1), ("d", 1, 1)], "k string, t int, v int")
    got = sorted(map(tuple, latest_before(left, right, ["k"], "t", ["v"]).collect()), key=str)
    assert got == [("a", 1, 0, None), ("a", 5, 0, 50), ("a", 5, 1, 50), ("a", 9, 0, None), ("b", 4, 0, None), ("c", 4, 0, None)]


def test_rate_of_generators_with_missing_seconds(spark):
    rows = [(1, 1, "producer", 0, 100), (1, 1, "producer", 10, 9_000), (1, 1, "consumer", 3, 50), (1, 1, "consumer", 2, 60),
            (1, 2, "producer", 5, 20_000), (1, 2, "producer", 6, 30_000), (1, 3, "producer", 5, 7), (1, 4, "consumer", 5, 7),
            (2, 1, "producer", 1, None), (1, 1, "producer", 10, 9_000)]
    stats = spark.createDataFrame(rows, "run_id long, gen_id long, role string, second long, row_index long")
    runs = spark.createDataFrame([(9, "flink", "x")], "run_id long, engine string, usecase string")
    assert [tuple(r) for r in generator_logs.sustainable_rate(stats, runs).collect()] == [(1, None, None, 3, 2, 30_000, 900.0)]
