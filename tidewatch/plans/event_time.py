"""Jobs over the event feed by event time: parsing, windows and feed metrics.

Every job reads ``feed_lines`` (and ``gen_sources`` where sides matter) from
``tables_dir`` and returns a DataFrame. Each ``*_SQL`` constant states the same
result for DuckDB and is used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewatch.functions.timecols import floor_div
from tidewatch.operators import events as ev
from tidewatch.operators import metrics, quantiles, windows
from tidewatch.plans.common import EVENTS_SQL, load_events, load_feed, materialize, source_sides
from tidewatch.sources.tables import load_table

# Event-time windows of the reports: 8 s long, sliding by 2 s.
LENGTH_MS = 8000
SLIDE_MS = 2000


def parse_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line once per ``line_id`` with an ``ok`` flag; bad lines keep null values."""
    return ev.parsed_lines(load_feed(spark, tables_dir))


PARSE_FEED_LINES_SQL = """
WITH parsed AS (
  SELECT DISTINCT line_id, key, price, ts_ms, recv_ms AS ingest_ms
  FROM (
    SELECT line_id, recv_ms,
           json_extract_string(o, '$.key') AS key,
           TRY_CAST(json_extract_string(o, '$.value') AS DOUBLE) AS price,
           CASE WHEN regexp_full_match(trim(json_extract_string(o, '$.ts')), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(json_extract_string(o, '$.ts')) AS BIGINT) END AS ts_ms
    FROM (
      SELECT *, CASE WHEN obj IS NOT NULL AND json_valid(obj) AND json_type(obj) = 'OBJECT'
                     THEN obj END AS o
      FROM (SELECT *, CASE WHEN strpos(line, '{') > 0 THEN substr(line, strpos(line, '{')) END AS obj
            FROM feed_lines)
    )
  )
)
SELECT line_id,
       (key IS NOT NULL AND price IS NOT NULL AND ts_ms IS NOT NULL) AS ok,
       CASE WHEN key IS NOT NULL AND price IS NOT NULL AND ts_ms IS NOT NULL THEN key END AS key,
       CASE WHEN key IS NOT NULL AND price IS NOT NULL AND ts_ms IS NOT NULL THEN price END AS price,
       CASE WHEN key IS NOT NULL AND price IS NOT NULL AND ts_ms IS NOT NULL THEN ts_ms END AS ts_ms,
       ingest_ms
FROM parsed
"""


def feed_events_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed events: ``line_id, run_id, source_id, key, price, ts_ms, ingest_ms``."""
    return load_events(spark, tables_dir)


FEED_EVENTS_SQL = "WITH " + EVENTS_SQL + """
SELECT line_id, run_id, source_id, key, price, ts_ms, ingest_ms FROM events
"""


def bad_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that cannot be parsed, once per ``line_id``, with origin and raw text."""
    return ev.bad_lines(load_feed(spark, tables_dir))


BAD_LINE_QUARANTINE_SQL = "WITH " + EVENTS_SQL + """
SELECT DISTINCT line_id, run_id, source_id, recv_ms, line
FROM feed_lines WHERE line_id NOT IN (SELECT line_id FROM events)
"""


def encode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event as a canonical wire line with all three values quoted."""
    return ev.encode_events(load_events(spark, tables_dir))


def sliding_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event in every 8 s window, sliding by 2 s, that covers its event time."""
    events = load_events(spark, tables_dir).select("line_id", "ts_ms")
    return (windows.sliding_windows(events, "ts_ms", LENGTH_MS, SLIDE_MS)
            .select("line_id", "window_start_ms", "window_end_ms"))


SLIDING_WINDOWS_SQL = "WITH " + EVENTS_SQL + """
SELECT line_id, (floor(ts_ms / 2000.0)::BIGINT - i) * 2000 AS window_start_ms,
       (floor(ts_ms / 2000.0)::BIGINT - i) * 2000 + 8000 AS window_end_ms
FROM events, range(4) r(i)
"""


def keyed_window_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key and event-time window: mean price, count, newest event and its arrival."""
    return windows.keyed_window_avg(load_events(spark, tables_dir), ["key"], LENGTH_MS, SLIDE_MS)


# Windows of each event: 4 starts, from floor(ts/S)*S back by S at a time.
_WINDOWED_EVENTS_SQL = EVENTS_SQL + """,
windowed AS (
  SELECT e.*, (floor(ts_ms / 2000.0)::BIGINT - i) * 2000 AS window_start_ms FROM events e, range(4) r(i)
)"""

KEYED_WINDOW_AVG_SQL = "WITH " + _WINDOWED_EVENTS_SQL + """
SELECT window_start_ms, window_start_ms + 8000 AS window_end_ms, key,
       avg(price) AS avg_price, count(*) AS n, max(ts_ms) AS max_ts_ms,
       arg_max(ingest_ms, ts_ms::HUGEINT * 1000000000000000 + ingest_ms) AS ingest_ms
FROM windowed GROUP BY window_start_ms, key
"""


def global_window_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event-time window over all keys: mean price, count and newest event."""
    return windows.global_window_avg(load_events(spark, tables_dir), LENGTH_MS, SLIDE_MS)


GLOBAL_WINDOW_AVG_SQL = "WITH " + _WINDOWED_EVENTS_SQL + """
SELECT window_start_ms, window_start_ms + 8000 AS window_end_ms,
       avg(price) AS avg_price, count(*) AS n, max(ts_ms) AS max_ts_ms,
       arg_max(ingest_ms, ts_ms::HUGEINT * 1000000000000000 + ingest_ms) AS ingest_ms
FROM windowed GROUP BY window_start_ms
"""


def rollup_keyed_to_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-key window averages merged into one count-weighted average per window."""
    keyed = keyed_window_avg(spark, tables_dir)
    return (windows.merge_averages(keyed, ["window_start_ms", "window_end_ms"])
            .select("window_start_ms", "window_end_ms", "avg_price", "n", "max_ts_ms", "ingest_ms"))


ROLLUP_KEYED_TO_GLOBAL_SQL = GLOBAL_WINDOW_AVG_SQL


def latest_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key: newest event time and the arrival time of that newest event."""
    return windows.latest_event(load_events(spark, tables_dir), ["key"])


LATEST_EVENT_SQL = "WITH " + EVENTS_SQL + """
SELECT key, max(ts_ms) AS max_ts_ms,
       arg_max(ingest_ms, ts_ms::HUGEINT * 1000000000000000 + ingest_ms) AS ingest_ms
FROM events GROUP BY key
"""


# Thinning factor of the modulo sample report.
SAMPLE_FACTOR = 10


def modulo_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose event time is a multiple of 10 ms."""
    events = load_events(spark, tables_dir).select("line_id", "ts_ms")
    return ev.modulo_sample(events, "ts_ms", SAMPLE_FACTOR)


MODULO_SAMPLE_SQL = "WITH " + EVENTS_SQL + """
SELECT line_id, ts_ms FROM events WHERE ((ts_ms % 10) + 10) % 10 = 0
"""

# Key fractions of the key-slice report: the leading 60% and the trailing 60%.
SLICE_FRACTIONS = (0.6, -0.6)


def key_slice(events: DataFrame, fractions=SLICE_FRACTIONS) -> DataFrame:
    """Events whose key is in a leading (p > 0) or trailing (p < 0) slice of the sorted keys.

    The key list is the distinct keys in code-point order. It is dealt to ranges of keys that are ranked side by side,
    each behind the number of keys in the ranges before it; events then meet the ranked list in a join.
    """
    for p in fractions:
        if not -1.0 <= p <= 1.0 or p == 0:
            raise ValueError(f"key fraction must be in [-1, 1] and not 0, got {p}")
    keys = events.select("key").distinct().repartitionByRange("key").withColumn("range", F.spark_partition_id())
    keys = materialize(keys, "key-ranges")  # ranges are drawn from a sample, so both uses below must see the same ones
    sizes = keys.groupBy("range").agg(F.count(F.lit(1)).alias("size"))
    before = sizes.select("range", (F.sum("size").over(Window.orderBy("range")) - F.col("size")).alias("before"),
                          F.sum("size").over(Window.partitionBy()).alias("k"))
    rank = F.row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    ranked = keys.withColumn("rank", rank).join(before, "range").select("key", (F.col("before") + F.col("rank")).alias("idx"), "k")
    per_fraction = ranked.withColumn("fraction", F.explode(F.array(*[F.lit(float(p)) for p in fractions])))
    lower = F.when(F.col("fraction") > 0, F.lit(0)).otherwise(F.floor(F.col("k") * (F.lit(1.0) + F.col("fraction"))))
    upper = F.when(F.col("fraction") > 0, F.floor(F.col("k") * F.col("fraction"))).otherwise(F.col("k"))
    chosen = (per_fraction.where((F.col("idx") >= lower) & (F.col("idx") < upper))
                          .select("fraction", "key"))
    return events.join(chosen, "key").select("fraction", "line_id", "key")


def key_slice_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events in the leading and trailing 60% slices of the ordered key list."""
    return key_slice(load_events(spark, tables_dir).select("line_id", "key"))


KEY_SLICE_FILTER_SQL = "WITH " + EVENTS_SQL + """,
ranked AS (SELECT key, row_number() OVER (ORDER BY key) - 1 AS idx, count(*) OVER () AS k
           FROM (SELECT DISTINCT key FROM events)),
fr AS (SELECT * FROM (VALUES (0.6::DOUBLE), (-0.6::DOUBLE)) t(fraction)),
chosen AS (
  SELECT fraction, key FROM ranked, fr
  WHERE (fraction > 0 AND idx < floor(k * fraction))
     OR (fraction < 0 AND idx >= floor(k * (1 + fraction)))
)
SELECT c.fraction, e.line_id, e.key FROM events e JOIN chosen c USING (key)
"""


def event_rate_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events produced per source and event-time second."""
    events = load_events(spark, tables_dir).select("source_id", "ts_ms")
    return metrics.rate_series(events, "ts_ms", by=["source_id"], count_col="events")


EVENT_RATE_SERIES_SQL = "WITH " + EVENTS_SQL + """
SELECT source_id, floor(ts_ms / 1000.0)::BIGINT AS second, count(*) AS events
FROM events GROUP BY ALL
"""


def queue_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: exact percentiles of arrival minus creation time."""
    events = load_events(spark, tables_dir)
    delays = events.select("source_id", (F.col("ingest_ms") - F.col("ts_ms")).alias("delay"))
    return quantiles.exact_percentiles(delays, ["source_id"], "delay")


def exact_percentiles_sql(source: str, group_cols: str, value: str, extra: str = "") -> str:
    """DuckDB text of the exact percentile rule over ``source``."""
    return f"""
SELECT {group_cols}, count(*) AS n,
       quantile_disc({value}, 0.05) AS p05, quantile_disc({value}, 0.25) AS p25,
       quantile_disc({value}, 0.50) AS p50, quantile_disc({value}, 0.75) AS p75,
       quantile_disc({value}, 0.95) AS p95{extra}
FROM {source} WHERE {value} IS NOT NULL GROUP BY {group_cols}
"""


QUEUE_DELAY_QUANTILES_SQL = "WITH " + EVENTS_SQL + ", delays AS (SELECT source_id, ingest_ms - ts_ms AS delay FROM events)" + \
    exact_percentiles_sql("delays", "source_id", "delay")


def ingest_rate_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines consumed per run and arrival second, bad lines included, once per ``line_id``."""
    lines = ev.distinct_lines(load_feed(spark, tables_dir), ("line_id", "run_id", "recv_ms"))
    return metrics.rate_series(lines, "recv_ms", by=["run_id"], count_col="lines")


_LINES_SQL = """lines AS (SELECT DISTINCT line_id, run_id, source_id, recv_ms FROM feed_lines)"""

INGEST_RATE_SERIES_SQL = "WITH " + _LINES_SQL + """
SELECT run_id, floor(recv_ms / 1000.0)::BIGINT AS second, count(*) AS lines FROM lines GROUP BY ALL
"""


def cumulative_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and arrival second: lines so far over whole seconds since the run's first second."""
    counts = ingest_rate_series(spark, tables_dir)
    return (metrics.cumulative_throughput(counts, by=["run_id"], count_col="lines")
            .select("run_id", "second", "rows_so_far", "throughput"))


CUMULATIVE_THROUGHPUT_SQL = "WITH " + _LINES_SQL + """,
c AS (SELECT run_id, floor(recv_ms / 1000.0)::BIGINT AS second, count(*) AS lines FROM lines GROUP BY ALL),
r AS (SELECT run_id, second,
             sum(lines) OVER (PARTITION BY run_id ORDER BY second)::BIGINT AS rows_so_far,
             second - min(second) OVER (PARTITION BY run_id) AS el
      FROM c)
SELECT run_id, second, rows_so_far,
       CASE WHEN el = 0 THEN 0 ELSE floor(rows_so_far / el)::BIGINT END AS throughput FROM r
"""


def backlog_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and second: events produced so far minus events received so far."""
    events = load_events(spark, tables_dir).select("run_id", "ts_ms", "ingest_ms")
    return metrics.backlog_series(events)


BACKLOG_SERIES_SQL = "WITH " + EVENTS_SQL + """,
secs AS (SELECT DISTINCT run_id, s AS second FROM (
           SELECT run_id, floor(ts_ms / 1000.0)::BIGINT AS s FROM events
           UNION ALL SELECT run_id, floor(ingest_ms / 1000.0)::BIGINT FROM events)),
p AS (SELECT run_id, floor(ts_ms / 1000.0)::BIGINT AS s, count(*) AS c FROM events GROUP BY ALL),
r AS (SELECT run_id, floor(ingest_ms / 1000.0)::BIGINT AS s, count(*) AS c FROM events GROUP BY ALL)
SELECT run_id, second, produced, received, (produced - received)::BIGINT AS backlog FROM (
  SELECT x.run_id, x.second,
         (SELECT coalesce(sum(c), 0) FROM p WHERE p.run_id = x.run_id AND p.s <= x.second)::BIGINT AS produced,
         (SELECT coalesce(sum(c), 0) FROM r WHERE r.run_id = x.run_id AND r.s <= x.second)::BIGINT AS received
  FROM secs x)
"""


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and source: lines, first and last arrival and mean lines per second."""
    lines = ev.distinct_lines(load_feed(spark, tables_dir))
    return metrics.run_summary(lines).select(
        "run_id", "source_id", "lines", "first_recv_ms", "last_recv_ms", "lines_per_second")


RUN_SUMMARY_SQL = "WITH " + _LINES_SQL + """
SELECT run_id, source_id, count(*) AS lines, min(recv_ms) AS first_recv_ms, max(recv_ms) AS last_recv_ms,
       CASE WHEN max(recv_ms) <> min(recv_ms)
            THEN count(*) / ((max(recv_ms) - min(recv_ms)) / 1000.0) END AS lines_per_second
FROM lines GROUP BY ALL
"""


def join_sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line dealt to the left or right join input by its source's port position."""
    lines = ev.distinct_lines(load_feed(spark, tables_dir), ("line_id", "source_id"))
    sides = source_sides(load_table(spark, tables_dir, "gen_sources"))
    return lines.join(sides, "source_id").select("line_id", "source_id", "side")


JOIN_SIDES_SQL = """
WITH sides AS (
  SELECT source_id, CASE WHEN port = min(port) OVER (PARTITION BY host) THEN 'left' ELSE 'right' END AS side
  FROM gen_sources)
SELECT DISTINCT f.line_id, f.source_id, s.side FROM feed_lines f JOIN sides s USING (source_id)
"""


def arrival_second(col: str = "recv_ms"):
    return floor_div(F.col(col), 1000)


# Arrival delays the lateness report counts: 1 s, 30 s and 30 min.
LATENESS_THRESHOLDS_MS = (1_000, 30_000, 1_800_000)


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and source: events arriving more than 1 s, 30 s and 30 min after their creation.

    The delay is arrival minus event time. The counts show how large a
    watermark delay must be before an event-time stream drops nothing, and
    which sources lag.
    """
    events = load_events(spark, tables_dir)
    delay = F.col("ingest_ms") - F.col("ts_ms")
    aggs = [F.count(F.lit(1)).alias("events")]
    aggs += [F.count_if(delay > t).alias(f"later_than_{t}_ms") for t in LATENESS_THRESHOLDS_MS]
    aggs += [F.max(delay).alias("max_delay_ms"), F.min(delay).alias("min_delay_ms")]
    return events.groupBy("run_id", "source_id").agg(*aggs)


LATE_EVENT_REPORT_SQL = "WITH " + EVENTS_SQL + """
SELECT run_id, source_id, count(*) AS events,
       count(*) FILTER (WHERE ingest_ms - ts_ms > 1000) AS later_than_1000_ms,
       count(*) FILTER (WHERE ingest_ms - ts_ms > 30000) AS later_than_30000_ms,
       count(*) FILTER (WHERE ingest_ms - ts_ms > 1800000) AS later_than_1800000_ms,
       max(ingest_ms - ts_ms) AS max_delay_ms, min(ingest_ms - ts_ms) AS min_delay_ms
FROM events GROUP BY run_id, source_id
"""
