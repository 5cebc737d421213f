import pytest

from tidewatch.plans import audits
from tests.conftest import assert_same_rows, data_dir, spark_frame, sql_frame

CASES = [
    (audits.window_setting_sweep, audits.WINDOW_SETTING_SWEEP_SQL),
    (audits.result_coverage_audit, audits.RESULT_COVERAGE_AUDIT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    tables = data_dir(folder)
    assert_same_rows(spark_frame(job(spark, tables)), sql_frame(tables, sql))


def test_short_run_has_no_results_but_a_row(spark):
    events = spark.createDataFrame([(1, "a", 100, 150), (2, "a", 0, 0), (2, "a", 900, 1000), (2, "b", 10, 1010)],
                                   "run_id long, key string, ts_ms long, ingest_ms long")
    got = sorted(map(tuple, audits.window_sweep(events, [(1000, 1000), (1000, 500)]).collect()))
    assert got == [(1, 1000, 500, 0, None, None, None), (1, 1000, 1000, 0, None, None, None),
                   (2, 1000, 500, 2, 1.0, 500, 1000), (2, 1000, 1000, 1, 1.0, 1000, 1000)]
    assert audits.window_sweep(events, []).count() == 0


def test_coverage_names_lost_and_repeated_events(spark):
    rows = "run_id long, key string, n long"
    runs = spark.createDataFrame([(1, "e", audits.KEYED), (2, "e", audits.GLOBAL), (3, "e", audits.KEYED)], "run_id long, engine string, usecase string")
    expected = spark.createDataFrame([(1, "a", 4), (1, "b", 4), (1, "c", 0), (2, None, 5)], rows)
    found = spark.createDataFrame([(1, "a", 4), (1, "a", 4), (1, "b", 0), (1, "A", 2), (2, "all", 4), (3, "a", 1)], rows)
    assert sorted(tuple(r)[3:] for r in audits.result_coverage(expected, found, runs).collect() if r["run_id"] != 2) == \
        [(0, 1, None, 0, 1), (8, 10, 1.25, 1, 1)]
    assert tuple(audits.result_coverage(expected, found, runs).where("run_id = 2").first())[3:] == (5, 4, 0.8, None, None)
