import pytest

from tidewatch.operators.joins import listed_matches, window_join, window_matches


@pytest.mark.parametrize("length,slide", [(8, 2), (5, 3), (3, 7)])
def test_window_join_finds_pairs_across_buckets(spark, length, slide):
    times = [*range(-70, 70, 3), 31, 32, 33, 5, 5]
    rows = lambda shift: [(n, "k", t + shift) for n, t in enumerate(times)]
    left, right = (spark.createDataFrame(rows(shift) * 2, "line_id long, key string, ts_ms long") for shift in (0, 1))
    left, right = (side.selectExpr("*", "1.5D AS price", "ts_ms AS ingest_ms") for side in (left, right))
    got = window_join(left, right, ["key"], "ts_ms", length, slide, copies=True)
    expected = [(start, a, b) for a, _, s in rows(0) for b, _, t in rows(1) for start in range(-140 * slide, 140 * slide, slide)
                if start <= s < start + length and start <= t < start + length]
    assert sorted(map(tuple, got.select("window_start_ms", "left_line_id", "right_line_id").collect())) == sorted(expected)


def test_matches_grow_with_events_and_list_every_pair(spark):
    side = lambda first: spark.range(first, first + 300).selectExpr("id AS line_id", "'k' AS key", "id % 300 * 10 AS ts_ms", "0.5D AS price", "id AS ingest_ms")
    left, right = side(0), side(1000)
    matches = window_matches(left, right)
    assert matches.count() == 1
    rows = window_join(left, right)
    listed = listed_matches(matches).select(*rows.columns)
    assert rows.count() == listed.count() > 300 * 300
    assert rows.exceptAll(listed).count() == 0
