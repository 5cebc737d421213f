"""Feed-line operators: parsing, de-duplication, quarantine and encoding.

A feed line is one text line as received from a generator endpoint, with the
receiver's ``line_id``, ``run_id``, ``source_id`` and arrival time ``recv_ms``.
A replayed copy repeats the whole row, so rows equal in ``line_id`` are copies
and each ``line_id`` is one line. Copies are removed with ``distinct()`` on
the parsed columns: identical rows parse identically, and a distinct runs as a
hash aggregate that map-side combines copies, where keeping the first row per
``line_id`` would need a sort aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.parsing import event_wire_line, with_event_fields
from tidewatch.functions.timecols import floor_to

EVENT_COLUMNS = ["line_id", "run_id", "source_id", "key", "price", "ts_ms", "ingest_ms"]


def parse_feed(feed: DataFrame, line_col: str = "line", ingest=None) -> DataFrame:
    """Add ``ok, key, price, ts_ms, ingest_ms`` to every feed row (no de-dup).

    ``ingest`` is the ingest clock: by default the arrival time ``recv_ms``;
    pass a column, e.g. ``unix_millis(current_timestamp())``, to stamp the
    time of processing instead.
    """
    ingest_col = F.col("recv_ms") if ingest is None else ingest
    return with_event_fields(feed, line_col).withColumn("ingest_ms", ingest_col.cast("long"))


def parsed_lines(feed: DataFrame) -> DataFrame:
    """One row per distinct ``line_id``: ``line_id, ok, key, price, ts_ms, ingest_ms``.

    Parsing runs before the de-duplicating shuffle, so only the small typed
    columns cross the network, never the raw text.
    """
    return (parse_feed(feed)
            .select("line_id", "ok", "key", "price", "ts_ms", "ingest_ms")
            .distinct())


def feed_events(feed: DataFrame, ingest=None) -> DataFrame:
    """Typed events: one row per distinct ``line_id`` whose line parses.

    Columns: ``line_id, run_id, source_id, key, price, ts_ms, ingest_ms``.
    A resent line with a new ``line_id`` is its own event.
    """
    return (parse_feed(feed, ingest=ingest)
            .where(F.col("ok"))
            .select(*EVENT_COLUMNS)
            .distinct())


def bad_lines(feed: DataFrame) -> DataFrame:
    """Lines that do not parse, once per ``line_id``, with the raw text."""
    return (parse_feed(feed)
            .where(~F.col("ok"))
            .select("line_id", "run_id", "source_id", "recv_ms", "line")
            .distinct())


def distinct_lines(feed: DataFrame, cols=("line_id", "run_id", "source_id", "recv_ms")) -> DataFrame:
    """Every line once per ``line_id``, bad lines included, without the text."""
    return feed.select(*cols).distinct()


def encode_events(events: DataFrame) -> DataFrame:
    """``line_id, line``: each event rendered as a canonical wire line."""
    return events.select("line_id", event_wire_line("key", "price", "ts_ms").alias("line"))


def modulo_sample(df: DataFrame, col: str, factor) -> DataFrame:
    """Keep rows whose ``col`` is a multiple of ``factor`` (non-negative remainder)."""
    return df.where(F.pmod(F.col(col), F.lit(factor) if not isinstance(factor, Column) else factor) == 0)


def composite_key(df: DataFrame, cols, name: str = "join_key") -> DataFrame:
    """A single struct join key from several columns, e.g. key and price."""
    return df.withColumn(name, F.struct(*[F.col(c) for c in cols]))


def with_arrival_second(df: DataFrame, time_col: str = "recv_ms", name: str = "second") -> DataFrame:
    return df.withColumn(name, (floor_to(F.col(time_col), 1000) / 1000).cast("long"))
