import numpy as np
import pytest

from tidewatch.plans import generator_logs as gl
from tidewatch.plans import results as rp
from tests.conftest import assert_same_rows, data_dir, spark_frame, sql_frame

CASES = [
    ("result_merge_job", rp.result_merge_job, rp.RESULT_MERGE_JOB_SQL),
    ("result_latency_report", rp.result_latency_report, rp.RESULT_LATENCY_REPORT_SQL),
    ("latency_breakdown", rp.latency_breakdown, rp.LATENCY_BREAKDOWN_SQL),
    ("engine_latency_comparison", rp.engine_latency_comparison, rp.ENGINE_LATENCY_COMPARISON_SQL),
    ("key_latency_report", rp.key_latency_report, rp.KEY_LATENCY_REPORT_SQL),
    ("result_rate_series", rp.result_rate_series, rp.RESULT_RATE_SERIES_SQL),
    ("benchmark_scorecard", rp.benchmark_scorecard, rp.BENCHMARK_SCORECARD_SQL),
    ("sink_latency_report", rp.sink_latency_report, rp.SINK_LATENCY_REPORT_SQL),
    ("result_duplicate_report", rp.result_duplicate_report, rp.RESULT_DUPLICATE_REPORT_SQL),
    ("generator_rate_from_logs", gl.generator_rate_from_logs, gl.GENERATOR_RATE_FROM_LOGS_SQL),
    ("generator_backlog_from_logs", gl.generator_backlog_from_logs, gl.GENERATOR_BACKLOG_FROM_LOGS_SQL),
    ("generator_stats_export", gl.generator_stats_export, gl.GENERATOR_STATS_EXPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    tables = data_dir(folder)
    assert_same_rows(spark_frame(job(spark, tables)), sql_frame(tables, sql))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_error(spark, folder):
    tables = data_dir(folder)
    approx = spark_frame(rp.result_latency_quantiles_approx(spark, tables)).set_index("run_id")
    values = sql_frame(tables, "WITH " + rp.RESULTS_SQL + " SELECT run_id, latency_ms FROM results")
    assert set(approx.index) == set(values["run_id"])
    for run, grp in values.groupby("run_id"):
        v = np.sort(grp["latency_ms"].to_numpy())
        n = len(v)
        assert approx.loc[run, "n"] == n
        for p in (5, 25, 50, 75, 95):
            est = approx.loc[run, f"p{p:02d}"]
            target = int(np.ceil(p * n / 100))
            ranks = np.nonzero(v == est)[0] + 1
            assert len(ranks) > 0, "estimate must be a value of the data"
            assert np.min(np.abs(ranks - target)) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rollup_from_summaries_keeps_ranks(spark, folder):
    tables = data_dir(folder)
    got = spark_frame(rp.latency_rollup_job(spark, tables))
    samples = sql_frame(tables, "WITH " + rp._LATENCY_SAMPLES_SQL + """
        SELECT s.run_id, engine, recv_ms // 60000 * 60000 AS minute, latency_ms FROM samples s
        LEFT JOIN bench_runs USING (run_id) WHERE latency_ms IS NOT NULL""")
    groups = {"minute": samples.groupby(["run_id", "minute"]), "run": samples.groupby(["run_id"]), "engine": samples.groupby(["engine"])}
    assert len(got) == sum(g.ngroups for g in groups.values())
    for row in got.itertuples():
        key = {"minute": (row.run_id, row.minute_start_ms), "run": (row.run_id,), "engine": (row.engine,)}[row.level]
        values = np.sort(groups[row.level].get_group(key)["latency_ms"].to_numpy())
        assert row.n == len(values)
        for p in (5, 25, 50, 75, 95):
            ranks = np.flatnonzero(values == getattr(row, f"p{p:02d}")) + 1
            assert len(ranks) and np.min(np.abs(ranks - int(np.ceil(p * len(values) / 100)))) <= 0.01 * len(values)
