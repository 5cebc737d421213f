"""Synthetic benchmark events, generated in parallel on the cluster.

For each generator endpoint (a row of ``gen_sources``) events ``0 .. count-1``
are generated with round-robin keys from the endpoint's key slice and seeded
uniform prices, then given burst-paced event times. Every value depends only
on the seed, the endpoint and the event id, so the same settings give the same
rows under any partitioning or cluster size, and generation scales with the
cluster: ids are dealt out as blocks, and each task expands its own blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewatch.functions.timecols import floor_div

# Generator key list: 'K000' to 'K159'; an endpoint uses its first key_count.
KEY_PREFIX = "K"
KEY_LIST_SIZE = 160

# Defaults of a benchmark run: 900,000 events per endpoint, seed 42.
DEFAULT_COUNT = 900_000
DEFAULT_SEED = 42

# Burst pacing defaults: one row per burst, 1 ms apart, doubled during
# alternate runs of 100,000 rows, starting 2026-05-04 08:00 UTC.
BURST_SIZE = 1
BURST_GAP_MS = 1
SPIKE_LENGTH = 100_000
SPIKE_FACTOR = 2
START_MS = 1_777_881_600_000

_UNIT = float(2 ** 53)


def key_name(index: Column) -> Column:
    return F.format_string(f"{KEY_PREFIX}%03d", index)


def key_slice_bounds(key_count: Column, fraction: Column) -> tuple[Column, Column]:
    """``(offset, size)`` of an endpoint's key slice; fails on an empty or invalid slice.

    ``p > 0`` keeps the first ``floor(K * p)`` keys, ``p < 0`` the keys from
    index ``floor(K * (1 + p))`` on.
    """
    k = key_count.cast("long")
    lead = F.floor(k * fraction).cast("long")
    tail_from = F.floor(k * (F.lit(1.0) + fraction)).cast("long")
    offset = F.when(fraction > 0, F.lit(0).cast("long")).otherwise(tail_from)
    size = F.when(fraction > 0, lead).otherwise(k - tail_from)
    bad = (fraction.isNull() | (fraction < -1.0) | (fraction > 1.0) | (fraction == 0) | (size <= 0)
           | (k > KEY_LIST_SIZE))
    size = F.when(bad, F.raise_error(F.lit("key fraction must give a non-empty slice within [-1, 1]"))
                  ).otherwise(size)
    return offset, size


def uniform(seed: int, *cols) -> Column:
    """A uniform double in ``[0, 1)`` from a 64-bit hash of the seed and ``cols``."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(_UNIT))


def generate_events(gen_sources: DataFrame, count: int = DEFAULT_COUNT, seed: int = DEFAULT_SEED,
                    block: int = 50_000, partitions: int | None = None) -> DataFrame:
    """``source_id, event_id, key, price`` for ``count`` events per endpoint.

    Java-profile endpoints send float prices uniform in ``[5, 100)``, C-profile
    endpoints integer prices uniform in ``0 .. 999`` (as doubles).
    """
    n_blocks = -(-count // block)
    offset, size = key_slice_bounds(F.col("key_count"), F.col("key_fraction"))
    blocks = (gen_sources.select("source_id", "profile", offset.alias("_off"), size.alias("_size"))
                         .withColumn("_blk", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))))
    spark = gen_sources.sparkSession
    parts = partitions or spark.sparkContext.defaultParallelism
    blocks = blocks.repartition(parts)
    first = F.col("_blk") * block
    last = F.least(first + block, F.lit(count)) - 1
    events = blocks.select("source_id", "profile", "_off", "_size",
                           F.explode(F.sequence(first.cast("long"), last.cast("long"))).alias("event_id"))
    return event_values(events, seed)


def event_values(ids: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Key and price of rows carrying ``source_id, profile, event_id`` and the slice ``_off, _size``."""
    u = uniform(seed, F.col("source_id"), F.col("event_id"))
    price = F.when(F.col("profile") == "java", F.lit(5.0) + u * F.lit(95.0)).otherwise(F.floor(u * 1000).cast("double"))
    key = key_name(F.col("_off") + F.pmod(F.col("event_id"), F.col("_size")))
    return ids.select("source_id", "event_id", key.alias("key"), price.alias("price"), "profile")


def indexed_sources(gen_sources: DataFrame) -> DataFrame:
    """Endpoints numbered ``0 .. n-1`` by ``source_id``, with their key slices.

    ``gen_sources`` is a small configuration table (one row per endpoint), so
    numbering it in one ordered window is cheap.
    """
    offset, size = key_slice_bounds(F.col("key_count"), F.col("key_fraction"))
    return gen_sources.select(
        (F.row_number().over(Window.orderBy("source_id")) - 1).cast("long").alias("_src_idx"),
        "source_id", "profile", offset.alias("_off"), size.alias("_size"))


def burst_ts(event_id, burst_size: int = BURST_SIZE, gap_ms: int = BURST_GAP_MS,
             spike_length: int = SPIKE_LENGTH, spike_factor: int = SPIKE_FACTOR, start_ms: int = START_MS) -> Column:
    """Event time of row ``i``: bursts of ``g`` rows ``gap_ms`` apart, ``m`` times larger in spikes.

    Rows come in alternating runs of ``V`` rows, starting with a spike run in
    which bursts hold ``g * m`` rows. With ``r = i mod 2V`` the row's slot is
    ``u = floor(i / 2V) * V * (1 + m) + min(r, V) + max(r - V, 0) * m`` and its
    time ``start + floor(u / (g * m)) * gap``.
    """
    i = event_id if isinstance(event_id, Column) else F.col(event_id)
    two_v = 2 * spike_length
    r = F.pmod(i, F.lit(two_v))
    u = (floor_div(i, two_v) * (spike_length * (1 + spike_factor))
         + F.least(r, F.lit(spike_length)) + F.greatest(r - spike_length, F.lit(0)) * spike_factor)
    return F.lit(start_ms) + floor_div(u, burst_size * spike_factor) * gap_ms


def burst_timestamps(events: DataFrame, **kw) -> DataFrame:
    """Add ``ts_ms`` from the burst pacing to rows with an ``event_id``."""
    return events.withColumn("ts_ms", burst_ts(F.col("event_id"), **kw))


def wire_lines(events: DataFrame) -> DataFrame:
    """Render events as each endpoint's profile sends them.

    Java endpoints send ``{ "key":"K","value":"P","ts": "T"}`` and C endpoints
    ``{"key":"K","value":"P","ts":"T"}`` with an integer price.
    """
    java = F.format_string('{ "key":"%s","value":"%s","ts": "%s"}', F.col("key"),
                           F.col("price").cast("string"), F.col("ts_ms").cast("string"))
    c = F.format_string('{"key":"%s","value":"%s","ts":"%s"}', F.col("key"),
                        F.col("price").cast("long").cast("string"), F.col("ts_ms").cast("string"))
    return events.withColumn("line", F.when(F.col("profile") == "java", java).otherwise(c))
