"""Windowed event analytics on Spark.

The library turns a benchmark's raw event feed, engine result files, latency
samples and generator logs into typed tables, and computes the benchmark's
workloads on them: sliding-window aggregation per key and over all keys,
windowed joins, one-to-one correlation, and latency, throughput and backlog
reports. The same operators run on batch tables and on Structured Streaming.

Layout:

- ``functions``: column expressions (parsing, window arithmetic, encoding).
- ``sources``: table loading, feed replay, the synthetic event generator and sinks.
- ``operators``: ``DataFrame -> DataFrame`` building blocks.
- ``plans``: ready-made jobs over a folder of tables, one per report or workload.
- ``streaming``: the continuous forms of the jobs.
"""

__version__ = "0.1.0"
