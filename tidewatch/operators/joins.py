"""Windowed joins and one-to-one correlation on tables.

``window_join`` is an inner equi-join inside each sliding window. Left rows go
to the time bucket of their own, right rows to each bucket in their reach, and
both are joined on key and bucket, so a pair forms once, and only then are the
windows listed that it shares. Hashing on (key, bucket) spreads even a hot key
over many tasks. Buckets are several windows long, so few rows are in two.

``window_pair_counts`` sizes that join without listing pairs: each side is
counted per key and pane, panes are merged into windows, and only the counts
are joined.

``new_arrival_join`` matches each arriving row once, at the slide boundary
after it, against the other side's window ending there.

``correlate`` joins N inputs one-to-one on an id with a grouped aggregate, not
with N-1 joins, so incomplete ids cost nothing extra.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.timecols import first_window_start, floor_div, floor_to, window_starts


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def _prefixed(df: DataFrame, prefix: str, keep) -> DataFrame:
    return df.select(*[F.col(c).alias(c if c in keep else f"{prefix}{c}") for c in df.columns])


def pair_provenance(joined: DataFrame, left_ts: str = "left_ts_ms", right_ts: str = "right_ts_ms",
                    left_ingest: str = "left_ingest_ms", right_ingest: str = "right_ingest_ms") -> DataFrame:
    """Give a pair the later event time and that side's ingest time (left on a tie)."""
    later_left = F.col(left_ts) >= F.col(right_ts)
    return (joined.withColumn("max_ts_ms", F.greatest(F.col(left_ts), F.col(right_ts)))
                  .withColumn("ingest_ms", F.when(later_left, F.col(left_ingest)).otherwise(F.col(right_ingest))))


def time_buckets(time_col: str, length_ms) -> list[Column]:
    """A row's own bucket of ``length_ms``, ``_own``, and one row each, ``_bucket``, for it and the next one.

    Two times less than ``length_ms`` apart lie in the same bucket or in neighbours, so their rows meet in the later one.
    """
    own = floor_div(F.col(time_col), length_ms)
    return [own.alias("_own"), F.explode(F.array(own, own + 1)).alias("_bucket")]


def meet_once(left_own: str, right_own: str) -> Column:
    """True in one of the buckets in which a pair of rows meets: the later of the two rows' own."""
    return F.col("_bucket") == F.greatest(left_own, right_own)


def shared_windows(a: str, b: str, length_ms, slide_ms) -> Column:
    """The starts of all sliding windows that cover both times; an empty array if none does."""
    first, last = first_window_start(F.greatest(a, b), length_ms, slide_ms), floor_to(F.least(a, b), slide_ms)
    return F.when(first <= last, F.sequence(first, last, _c(slide_ms))).otherwise(F.array().cast("array<long>"))


#: Length of a time bucket of ``window_join`` in windows. Longer ones copy fewer rows and compare more pairs that are too far apart.
BUCKET_WINDOWS = 4


def reached_buckets(time_col: str, length_ms) -> Column:
    """The buckets, one or two, of all times less than ``length_ms`` from a row's own."""
    reach, bucket = _c(length_ms) - 1, _c(length_ms) * BUCKET_WINDOWS
    return F.sequence(floor_div(F.col(time_col) - reach, bucket), floor_div(F.col(time_col) + reach, bucket))


def _bucketed(left: DataFrame, right: DataFrame, keys, cols, time_col: str, length: Column, slide: Column) -> tuple[DataFrame, DataFrame]:
    """Both sides of the windowed join with their ``_bucket``; the left side holds the window settings too."""
    return (left.select(*keys, *cols, length.alias("_len"), slide.alias("_slide"), floor_div(time_col, length * BUCKET_WINDOWS).alias("_bucket")),
            right.select(*keys, *cols, F.explode(reached_buckets(time_col, length)).alias("_bucket")))


def _in_shared_windows(pairs: DataFrame, time_col: str) -> DataFrame:
    """One row per window that a pair of a bucket shares, with the later event's times."""
    times = [f"left_{time_col}", f"right_{time_col}"]
    near = pairs.where(F.abs(F.col(times[0]) - F.col(times[1])) < F.col("_len"))
    rows = (near.withColumn("window_start_ms", F.explode(shared_windows(*times, "_len", "_slide")))
                .withColumn("window_end_ms", F.col("window_start_ms") + F.col("_len")).drop("_len", "_slide", "_bucket"))
    return pair_provenance(rows, *times)


def window_join(left: DataFrame, right: DataFrame, on=("key",), time_col: str = "ts_ms",
                length_ms=8000, slide_ms=2000, carry=("line_id", "ts_ms", "price", "ingest_ms"),
                partition_cols=(), copies: bool = False) -> DataFrame:
    """Inner equi-join on ``on`` inside every shared sliding window.

    Output: ``window_start_ms, window_end_ms``, the ``on`` and
    ``partition_cols`` columns, and ``left_<c>`` / ``right_<c>`` for each
    ``carry`` column, plus ``max_ts_ms`` and ``ingest_ms`` of J2.
    ``partition_cols`` (such as a run id) are joined on as well; ``length_ms``
    and ``slide_ms`` may be columns present on both sides. With ``copies``,
    rows equal in all these columns are one row. They are merged where the
    join has brought them together, which needs no shuffle of its own. The
    partitions are then as many as the session's setting says, however small,
    as the join makes far more rows than it reads.
    """
    keys = [*partition_cols, *on]
    cols = list(dict.fromkeys([*carry, time_col]))
    sides = _bucketed(left, right, keys, cols, time_col, _c(length_ms), _c(slide_ms))
    keys.append("_bucket")
    if copies:
        tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sides = [side.repartition(tasks, *keys).distinct() for side in sides]
    return _in_shared_windows(_prefixed(sides[0], "left_", [*keys, "_len", "_slide"]).join(_prefixed(sides[1], "right_", keys), keys), time_col)


def window_matches(left: DataFrame, right: DataFrame, on=("key",), time_col: str = "ts_ms", length_ms=8000, slide_ms=2000,
                   carry=("line_id", "ts_ms", "price", "ingest_ms")) -> DataFrame:
    """The windowed join with its pairs not yet listed: per ``on`` and time bucket, the left rows and the right rows in their reach.

    Its size follows the number of rows that have partners, where ``window_join`` grows with that of their pairs. It can be
    stored, and ``listed_matches`` gives the rows of ``window_join``. A list holds one key's rows of a few windows.
    """
    cols = list(dict.fromkeys([*carry, time_col]))
    sides = _bucketed(left, right, on, cols, time_col, _c(length_ms), _c(slide_ms))
    lists = [side.groupBy(*keys, "_bucket").agg(F.collect_list(F.struct(*cols)).alias(name))
             for side, keys, name in zip(sides, ([*on, "_len", "_slide"], on), ("_left", "_right"))]
    return lists[0].join(lists[1], [*on, "_bucket"])


def listed_matches(matches: DataFrame, time_col: str = "ts_ms") -> DataFrame:
    """The rows of ``window_join`` from those of ``window_matches``."""
    fields = lambda side: [F.col(f"{side}.{c}").alias(f"{side[1:]}_{c}") for c in matches.schema[side].dataType.elementType.names]
    others = [c for c in matches.columns if c not in ("_left", "_right")]
    pairs = matches.withColumn("_left", F.explode("_left")).withColumn("_right", F.explode("_right"))
    return _in_shared_windows(pairs.select(*others, *fields("_left"), *fields("_right")), time_col)


def thinned_window_join(left: DataFrame, right: DataFrame, on, time_col: str, newest_col: str, length_ms: str, slide_ms: str, factor: str,
                        carry) -> DataFrame:
    """Windowed join by ``time_col`` of the pairs whose newer ``newest_col`` is a multiple of ``factor``.

    That value is one side's own. So the join runs in two halves, each with one side thinned before rows are paired, and pairs
    that thinning would drop are never formed. Window settings and the factor are columns of both sides, the same for equal ``on``.
    Output: ``window_start_ms``, ``length_ms``, the ``on`` columns, and ``left_<c>`` and ``right_<c>`` for each ``carry`` column.
    """
    keys = [*on, "_bucket"]
    thin = lambda side: side.where(F.pmod(newest_col, factor) == 0)
    lp = lambda side: _prefixed(side.select(*on, length_ms, slide_ms, *carry, *time_buckets(time_col, F.col(length_ms))), "left_",
                                [*keys, length_ms, slide_ms])
    rp = lambda side: _prefixed(side.select(*on, *carry, *time_buckets(time_col, F.col(length_ms))), "right_", keys)
    newest = [F.col(f"{side}_{newest_col}") for side in ("left", "right")]
    pairs = (lp(thin(left)).join(rp(right), keys).where(newest[0] >= newest[1])
             .unionByName(lp(left).join(rp(thin(right)), keys).where(newest[0] < newest[1])))
    shared = shared_windows(f"left_{time_col}", f"right_{time_col}", F.col(length_ms), F.col(slide_ms))
    return (pairs.where(meet_once("left__own", "right__own")).withColumn("window_start_ms", F.explode(shared))
                 .drop(slide_ms, "_bucket", "left__own", "right__own"))


def window_pair_counts(sided: DataFrame, on=("key",), time_col: str = "ts_ms", length_ms=8000,
                       slide_ms=2000, partition_cols=(), pane_ms=None, side_col: str = "side",
                       left: str = "left", right: str = "right") -> DataFrame:
    """Per window and key: ``left_n``, ``right_n``, ``pairs`` and ``newest_ts_ms``.

    ``sided`` holds both inputs, told apart by ``side_col``. ``pairs`` equals
    the number of rows ``window_join`` yields for the group. Rows are never
    paired: one aggregation counts each side per key and pane, panes merge
    into windows, and the two sides' counts are taken from the same group.
    """
    keys = list(partition_cols) + list(on)
    L, S = _c(length_ms), _c(slide_ms)
    if pane_ms is None:
        pane_ms = (math.gcd(length_ms, slide_ms)
                   if isinstance(length_ms, int) and isinstance(slide_ms, int) else slide_ms)
    P = _c(pane_ms)
    is_left = F.col(side_col) == left
    is_right = F.col(side_col) == right
    panes = (sided.withColumn("_pane", floor_to(F.col(time_col), P))
                  .withColumn("_len", L).withColumn("_slide", S)
                  .groupBy(*keys, "_len", "_slide", "_pane")
                  .agg(F.count_if(is_left).alias("_ln"), F.count_if(is_right).alias("_rn"),
                       F.max(F.when(is_left | is_right, F.col(time_col))).alias("_max")))
    wins = panes.withColumn("window_start_ms", F.explode(window_starts(F.col("_pane"), F.col("_len"), F.col("_slide"))))
    counts = (wins.groupBy(*keys, "window_start_ms")
                  .agg(F.sum("_ln").alias("left_n"), F.sum("_rn").alias("right_n"), F.max("_max").alias("newest_ts_ms")))
    return (counts.where((F.col("left_n") > 0) & (F.col("right_n") > 0))
                  .select(*keys, "window_start_ms", "left_n", "right_n",
                          (F.col("left_n") * F.col("right_n")).alias("pairs"), "newest_ts_ms"))


def fire_points(t, length_ms, slide_ms) -> Column:
    """Slide boundaries ``e`` (multiples of S) with ``t`` in ``[e - L, e)``."""
    t, L, S = _c(t), _c(length_ms), _c(slide_ms)
    return F.sequence(floor_to(t, S) + S, floor_to(t + L, S), S)


def new_arrival_join(held: DataFrame, arrivals: DataFrame, on=("key", "price"), time_col: str = "ts_ms",
                     length_ms=8000, slide_ms=2000, carry=("line_id", "ts_ms")) -> DataFrame:
    """Match each arrival once, when its slide fires, against the held side's window.

    An arrival at ``t`` fires at ``e = (floor(t / S) + 1) * S`` and matches
    held rows with time in ``[e - L, e)`` and equal ``on`` columns. Held rows
    are placed at each fire point whose window covers them, so the join is an
    equi-join on ``on`` and ``fire_ms``; each pair appears at most once.
    """
    on = list(on)
    cols = list(dict.fromkeys(list(carry) + [time_col]))
    h = held.select(*on, *cols, F.explode(fire_points(F.col(time_col), length_ms, slide_ms)).alias("fire_ms"))
    a = arrivals.select(*on, *cols, (floor_to(F.col(time_col), _c(slide_ms)) + _c(slide_ms)).alias("fire_ms"))
    hp = _prefixed(h, "left_", on + ["fire_ms"])
    ap = _prefixed(a, "right_", on + ["fire_ms"])
    joined = hp.join(ap, on + ["fire_ms"], "inner")
    return joined.withColumn("max_ts_ms", F.greatest(F.col(f"left_{time_col}"), F.col(f"right_{time_col}")))


def correlation_counts(parts: DataFrame, inputs, id_col: str = "corr_id", input_col: str = "input",
                       time_col: str = "ts_ms", values=()) -> DataFrame:
    """Per id, what its status depends on: rows, first and last time, and each input's rows, time and values.

    Counts of separate parts of a table can be merged with ``merge_correlation``.
    """
    aggs = [F.count(F.lit(1)).alias("rows"), F.min(time_col).alias("_first"), F.max(time_col).alias("_last")]
    for i in inputs:
        is_i = F.col(input_col) == i
        aggs.append(F.count_if(is_i).alias(f"_{i}_rows"))
        aggs.append(F.max(F.when(is_i, F.col(time_col))).alias(f"{i}_ts_ms"))
    for i, c in values:
        aggs.append(F.max(F.when(F.col(input_col) == i, F.col(c))).alias(f"{i}_{c}"))
    return parts.where(F.col(input_col).isin(list(inputs))).groupBy(id_col).agg(*aggs)


def _with_status(per_id: DataFrame, inputs, timeout_ms: int) -> DataFrame:
    # distinct inputs from the per-input counts: no separate distinct aggregate
    sent = [F.when(F.col(f"_{i}_rows") > 0, 1).otherwise(0) for i in inputs]
    per_id = per_id.withColumn("inputs", sum(sent[1:], sent[0]).cast("int"))
    dup = F.greatest(*[F.col(f"_{i}_rows") for i in inputs]) > 1
    complete = F.col("inputs") == len(inputs)
    in_time = (F.col("_last") - F.col("_first")) <= timeout_ms
    status = F.when(dup, "duplicate").when(complete & in_time, "matched").otherwise("expired")
    return per_id.withColumn("status", status)


def merge_counts(counts: DataFrame, inputs, id_col: str = "corr_id", time_col: str = "ts_ms", values=()) -> DataFrame:
    """Merge ``correlation_counts`` of several parts of a table into those of all parts together."""
    totals = ["rows", *[f"_{i}_rows" for i in inputs]]
    latest = ["_last", *[f"{i}_{time_col}" for i in inputs], *[f"{i}_{c}" for i, c in values]]
    return counts.groupBy(id_col).agg(*[F.sum(c).alias(c) for c in totals], F.min("_first").alias("_first"),
                                      *[F.max(c).alias(c) for c in latest])


def merge_correlation(counts: DataFrame, inputs, id_col: str = "corr_id", time_col: str = "ts_ms",
                      timeout_ms: int = 30000, values=()) -> DataFrame:
    """Merge ``correlation_counts`` of several parts of a table into one row per id with its status."""
    return _with_status(merge_counts(counts, inputs, id_col, time_col, values), inputs, timeout_ms)


def correlate_status(parts: DataFrame, inputs, id_col: str = "corr_id", input_col: str = "input",
                     time_col: str = "ts_ms", timeout_ms: int = 30000, values=()) -> DataFrame:
    """One row per id with its correlation status and per-input columns.

    ``status`` is ``duplicate`` if any input sent the id more than once (exact
    copies included), else ``matched`` if every input sent it and its times
    span at most ``timeout_ms``, else ``expired``. ``inputs`` counts the
    distinct inputs that sent it and ``rows`` its rows. For each input ``i``
    the output has ``<i>_ts_ms``, and for each ``(input, column)`` in
    ``values`` a ``<input>_<column>`` column.
    """
    inputs = list(inputs)
    return _with_status(correlation_counts(parts, inputs, id_col, input_col, time_col, values), inputs, timeout_ms)
