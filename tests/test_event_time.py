import pytest

from tidewatch.plans import event_time as et
from tests.conftest import assert_same_rows, data_dir, spark_frame, sql_frame

CASES = [
    ("parse_feed_lines", et.parse_feed_lines, et.PARSE_FEED_LINES_SQL),
    ("feed_events", et.feed_events_table, et.FEED_EVENTS_SQL),
    ("bad_line_quarantine", et.bad_line_quarantine, et.BAD_LINE_QUARANTINE_SQL),
    ("sliding_windows", et.sliding_windows, et.SLIDING_WINDOWS_SQL),
    ("keyed_window_avg", et.keyed_window_avg, et.KEYED_WINDOW_AVG_SQL),
    ("global_window_avg", et.global_window_avg, et.GLOBAL_WINDOW_AVG_SQL),
    ("rollup_keyed_to_global", et.rollup_keyed_to_global, et.ROLLUP_KEYED_TO_GLOBAL_SQL),
    ("latest_event", et.latest_event, et.LATEST_EVENT_SQL),
    ("modulo_sample", et.modulo_sample, et.MODULO_SAMPLE_SQL),
    ("key_slice_filter", et.key_slice_filter, et.KEY_SLICE_FILTER_SQL),
    ("event_rate_series", et.event_rate_series, et.EVENT_RATE_SERIES_SQL),
    ("queue_delay_quantiles", et.queue_delay_quantiles, et.QUEUE_DELAY_QUANTILES_SQL),
    ("ingest_rate_series", et.ingest_rate_series, et.INGEST_RATE_SERIES_SQL),
    ("cumulative_throughput", et.cumulative_throughput, et.CUMULATIVE_THROUGHPUT_SQL),
    ("backlog_series", et.backlog_series, et.BACKLOG_SERIES_SQL),
    ("run_summary", et.run_summary, et.RUN_SUMMARY_SQL),
    ("join_sides", et.join_sides, et.JOIN_SIDES_SQL),
    ("late_event_report", et.late_event_report, et.LATE_EVENT_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    tables = data_dir(folder)
    actual = spark_frame(job(spark, tables))
    expected = sql_frame(tables, sql)
    assert_same_rows(actual, expected)
