"""Sliding-window aggregation on tables.

Windows are half-open ``[start, start + L)`` with ``start`` a multiple of the
slide ``S``; a time lies in every window that covers it. ``L`` and ``S`` are
either literals or columns, so one plan can serve many runs with different
settings.

Aggregation is two-level. Rows are first aggregated into panes of
``gcd(L, S)`` milliseconds (for the common ``L % S == 0`` that is one slide),
and pane partials are then merged into windows. Every window is a whole
number of panes, so the result is exact, but raw rows are never copied
``L / S`` times and the large shuffle carries one partial per group and pane.
Sums, counts and maxima merge map-side, so a hot key does not pile up in one
task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.timecols import floor_to, newest_order_key, window_starts

WINDOW_RESULT = ["avg_price", "n", "max_ts_ms", "ingest_ms"]


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def _check_literal_window(length_ms, slide_ms) -> None:
    if isinstance(length_ms, int) and isinstance(slide_ms, int):
        if length_ms <= 0 or slide_ms <= 0:
            raise ValueError("window length and slide must be positive")
        if slide_ms > length_ms:
            raise ValueError("a slide longer than the window would skip rows")


def pane_size(length_ms, slide_ms):
    """Pane length: ``gcd(L, S)`` for literals, ``S`` when given columns.

    For column settings the caller passes a pane column explicitly when
    ``L`` is not a multiple of ``S`` (see ``plans.workloads``).
    """
    if isinstance(length_ms, int) and isinstance(slide_ms, int):
        return math.gcd(length_ms, slide_ms)
    return slide_ms


def sliding_windows(df: DataFrame, time_col: str, length_ms, slide_ms,
                    start_col: str = "window_start_ms", end_col: str = "window_end_ms") -> DataFrame:
    """One row per input row and window covering its time (tumbling if ``L == S``)."""
    _check_literal_window(length_ms, slide_ms)
    return (df.withColumn(start_col, F.explode(window_starts(F.col(time_col), _c(length_ms), _c(slide_ms))))
              .withColumn(end_col, F.col(start_col) + _c(length_ms)))


def window_aggregate(df: DataFrame, group_cols, time_col: str, length_ms, slide_ms,
                     pane_ms=None, value_col: str = "price", ts_col: str = "ts_ms",
                     ingest_col: str | None = "ingest_ms", carry_cols=(),
                     last_time: bool = False) -> DataFrame:
    """Per group and window: ``avg_price, n, max_ts_ms, ingest_ms``.

    ``time_col`` places rows in windows (event time or arrival time).
    ``max_ts_ms`` is the newest ``ts_col`` and ``ingest_ms`` the largest
    ``ingest_col`` among rows with that newest time. ``carry_cols`` are
    columns constant per group (such as a run's settings) kept in the output.
    With ``last_time`` the output also has ``last_time_ms``, the largest
    ``time_col`` in the window, for callers that cut off unfinished windows.
    """
    _check_literal_window(length_ms, slide_ms)
    group_cols = list(group_cols)
    carry = [c for c in carry_cols if c not in group_cols]
    pane = pane_size(length_ms, slide_ms) if pane_ms is None else pane_ms
    L, S, P = _c(length_ms), _c(slide_ms), _c(pane)

    pane_aggs = [
        F.sum(value_col).alias("_sum"),
        F.count(F.lit(1)).alias("_n"),
        F.max(ts_col).alias("_max_ts"),
    ]
    if ingest_col is not None:
        pane_aggs.append(F.max_by(ingest_col, newest_order_key(F.col(ts_col), F.col(ingest_col))).alias("_ingest"))
    if last_time:
        pane_aggs.append(F.max(time_col).alias("_last"))

    panes = (df.withColumn("_pane", floor_to(F.col(time_col), P))
               .groupBy(*group_cols, *carry, "_pane")
               .agg(*pane_aggs))

    windows = panes.withColumn("window_start_ms", F.explode(window_starts(F.col("_pane"), L, S)))
    win_aggs = [
        (F.sum("_sum") / F.sum("_n")).alias("avg_price"),
        F.sum("_n").alias("n"),
        F.max("_max_ts").alias("max_ts_ms"),
    ]
    if ingest_col is not None:
        win_aggs.append(F.max_by("_ingest", newest_order_key(F.col("_max_ts"), F.col("_ingest"))).alias("ingest_ms"))
    if last_time:
        win_aggs.append(F.max("_last").alias("last_time_ms"))
    out = (windows.groupBy(*group_cols, *carry, "window_start_ms")
                  .agg(*win_aggs)
                  .withColumn("window_end_ms", F.col("window_start_ms") + L))
    cols = ["window_start_ms", "window_end_ms", *group_cols, *carry, "avg_price", "n", "max_ts_ms"]
    if ingest_col is not None:
        cols.append("ingest_ms")
    if last_time:
        cols.append("last_time_ms")
    return out.select(*cols)


def keyed_window_avg(events: DataFrame, keys=("key",), length_ms=8000, slide_ms=2000,
                     time_col: str = "ts_ms", **kw) -> DataFrame:
    """Per key and sliding window: mean price, count, newest event and its ingest time."""
    return window_aggregate(events, list(keys), time_col, length_ms, slide_ms, **kw)


def global_window_avg(events: DataFrame, length_ms=8000, slide_ms=2000,
                      time_col: str = "ts_ms", **kw) -> DataFrame:
    """The same over all keys together; no key column."""
    return window_aggregate(events, [], time_col, length_ms, slide_ms, **kw)


def batch_keyed_avg(events: DataFrame, keys=("key",), batch_ms=2000,
                    time_col: str = "ingest_ms", **kw) -> DataFrame:
    """Per key and micro-batch ``[k*B, (k+1)*B)``: no state between batches."""
    return window_aggregate(events, list(keys), time_col, batch_ms, batch_ms, pane_ms=batch_ms, **kw)


def latest_event(events: DataFrame, keys=("key",), ts_col: str = "ts_ms",
                 ingest_col: str = "ingest_ms") -> DataFrame:
    """Per group: newest ``ts_ms`` and the largest ingest time among its rows."""
    return (events.groupBy(*keys)
                  .agg(F.max(ts_col).alias("max_ts_ms"),
                       F.max_by(ingest_col, newest_order_key(F.col(ts_col), F.col(ingest_col))).alias("ingest_ms")))


def merge_averages(partials: DataFrame, keys, avg_col: str = "avg_price", n_col: str = "n",
                   ts_col: str | None = "max_ts_ms", ingest_col: str | None = "ingest_ms") -> DataFrame:
    """Combine partial ``(avg, n)`` rows into count-weighted means per group.

    Newest times and their ingest times combine as in ``latest_event``.
    """
    aggs = [
        (F.sum(F.col(avg_col) * F.col(n_col)) / F.sum(n_col)).alias(avg_col),
        F.sum(n_col).alias(n_col),
    ]
    if ts_col is not None:
        aggs.append(F.max(ts_col).alias(ts_col))
        if ingest_col is not None:
            aggs.append(F.max_by(ingest_col, newest_order_key(F.col(ts_col), F.col(ingest_col))).alias(ingest_col))
    return partials.groupBy(*keys).agg(*aggs)


def with_latency(df: DataFrame, emit=None, max_ts_col: str = "max_ts_ms",
                 ingest_col: str | None = "ingest_ms") -> DataFrame:
    """Add ``latency_ms = emit - max_ts_ms`` and ``processing_latency_ms = emit - ingest_ms``.

    ``emit`` is the emit clock as a column; by default the window end, the
    earliest moment a window's result can be emitted.
    """
    emit_col = F.col("window_end_ms") if emit is None else _c(emit)
    out = df.withColumn("latency_ms", (emit_col - F.col(max_ts_col)).cast("long"))
    if ingest_col is not None:
        out = out.withColumn("processing_latency_ms", (emit_col - F.col(ingest_col)).cast("long"))
    return out
