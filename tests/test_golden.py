"""Small hand-built inputs with hand-computed results for the operators."""

from pyspark.sql import functions as F

from tidewatch.operators import joins, metrics, windows

EVENTS = "side string, key string, price double, ts_ms long, ingest_ms long, line_id long"
ROWS = [
    ("left", "AF", 10.0, 1000, 1100, 1),
    ("left", "AX", 5.0, 1500, 1600, 2),
    ("left", "AF", 20.0, 2000, 2300, 3),
    ("left", "AF", 60.0, 3999, 4100, 4),
    ("left", "AF", 30.0, 4000, 4050, 5),
    ("right", "AF", 1.0, 2500, 2600, 6),
    ("right", "AL", 1.0, 2500, 2700, 7),
    ("right", "AF", 1.0, 7000, 7100, 8),
]


def _frame(spark):
    return spark.createDataFrame(ROWS, EVENTS)


def test_keyed_windows_half_open_edges_and_newest_event(spark):
    left = _frame(spark).where("side = 'left'")
    got = {(r.window_start_ms, r.key): (round(r.avg_price, 9), r.n, r.max_ts_ms, r.ingest_ms)
           for r in windows.keyed_window_avg(left, ["key"], 4000, 2000).collect()}
    assert got == {
        (-2000, "AF"): (10.0, 1, 1000, 1100),
        (-2000, "AX"): (5.0, 1, 1500, 1600),
        (0, "AF"): (30.0, 3, 3999, 4100),
        (0, "AX"): (5.0, 1, 1500, 1600),
        (2000, "AF"): (round(110 / 3, 9), 3, 4000, 4050),
        (4000, "AF"): (30.0, 1, 4000, 4050),
    }


def test_global_windows(spark):
    left = _frame(spark).where("side = 'left'")
    got = {r.window_start_ms: (round(r.avg_price, 9), r.n) for r in windows.global_window_avg(left, 4000, 2000).collect()}
    assert got == {-2000: (7.5, 2), 0: (23.75, 4), 2000: (round(110 / 3, 9), 3), 4000: (30.0, 1)}


def test_true_mean_not_sum_over_count_plus_count(spark):
    df = spark.createDataFrame([("A", 10.0, 0, 0), ("A", 20.0, 1, 1)], "key string, price double, ts_ms long, ingest_ms long")
    assert windows.keyed_window_avg(df, ["key"], 2000, 2000).first().avg_price == 15.0


def test_newest_event_takes_largest_ingest_on_ties(spark):
    df = spark.createDataFrame([("A", 5, 7), ("A", 5, 9), ("A", 4, 20)], "key string, ts_ms long, ingest_ms long")
    r = windows.latest_event(df, ["key"]).first()
    assert (r.max_ts_ms, r.ingest_ms) == (5, 9)


def test_merge_averages_weights_by_count(spark):
    df = spark.createDataFrame([("w", 10.0, 1, 1, 1), ("w", 30.0, 3, 2, 2)],
                               "g string, avg_price double, n long, max_ts_ms long, ingest_ms long")
    r = windows.merge_averages(df, ["g"]).first()
    assert (r.avg_price, r.n) == (25.0, 4)


def test_window_join_pairs_once_per_shared_window(spark):
    df = _frame(spark)
    left, right = df.where("side = 'left'"), df.where("side = 'right'")
    got = sorted((r.window_start_ms, r.left_ts_ms, r.right_ts_ms, r.max_ts_ms, r.ingest_ms)
                 for r in joins.window_join(left, right, ["key"], "ts_ms", 4000, 2000).collect())
    assert got == [
        (0, 1000, 2500, 2500, 2600), (0, 2000, 2500, 2500, 2600), (0, 3999, 2500, 3999, 4100),
        (2000, 2000, 2500, 2500, 2600), (2000, 3999, 2500, 3999, 4100), (2000, 4000, 2500, 4000, 4050),
        (4000, 4000, 7000, 7000, 7100),
    ]
    counts = joins.window_pair_counts(df, ["key"], "ts_ms", 4000, 2000)
    assert counts.agg(F.sum("pairs")).first()[0] == 7


def test_new_arrival_join_matches_each_pair_once(spark):
    df = _frame(spark)
    left, right = df.where("side = 'left'"), df.where("side = 'right'")
    got = sorted((r.left_ts_ms, r.right_ts_ms) for r in
                 joins.new_arrival_join(left, right, ["key"], "ts_ms", 4000, 2000).collect())
    assert got == [(1000, 2500), (2000, 2500), (3999, 2500), (4000, 7000)]


def test_correlation_statuses(spark):
    parts = spark.createDataFrame(
        [(1, "a", 0), (1, "b", 5), (2, "a", 0), (2, "b", 50), (3, "a", 1), (4, "a", 1), (4, "a", 2)],
        "corr_id long, input string, ts_ms long")
    got = {r.corr_id: r.status for r in joins.correlate_status(parts, ["a", "b"], timeout_ms=10).collect()}
    assert got == {1: "matched", 2: "expired", 3: "expired", 4: "duplicate"}


def test_cumulative_throughput_example(spark):
    counts = spark.createDataFrame([(1, 100, 10), (1, 101, 20), (1, 102, 30)], "run_id long, second long, lines long")
    got = [r.throughput for r in metrics.cumulative_throughput(counts).orderBy("second").collect()]
    assert got == [0, 30, 30]
