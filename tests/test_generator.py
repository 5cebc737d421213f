import numpy as np
from pyspark.sql import functions as F

from tidewatch.functions.parsing import with_event_fields
from tidewatch.plans.common import source_sides
from tidewatch.sources import generator as gen
from tidewatch.sources.tables import load_table
from tests.conftest import data_dir, duck

COUNT = 20_000


def _sources(spark):
    return load_table(spark, data_dir("sf0.01"), "gen_sources")


def test_keys_follow_slices_round_robin(spark):
    ev = gen.generate_events(_sources(spark), count=COUNT).toPandas()
    src = _sources(spark).toPandas().set_index("source_id")
    assert len(ev) == COUNT * len(src)
    for sid, grp in ev.groupby("source_id"):
        k, p = int(src.loc[sid, "key_count"]), float(src.loc[sid, "key_fraction"])
        keys = [f"K{i:03d}" for i in range(k)]
        sl = keys[: int(np.floor(k * p))] if p > 0 else keys[int(np.floor(k * (1 + p))):]
        grp = grp.sort_values("event_id")
        expected = [sl[i % len(sl)] for i in grp["event_id"]]
        assert list(grp["key"]) == expected


def test_prices_in_range_and_uniform(spark):
    ev = gen.generate_events(_sources(spark), count=COUNT).toPandas()
    java = ev[ev.profile == "java"]["price"].to_numpy()
    c = ev[ev.profile == "c"]["price"].to_numpy()
    assert java.min() >= 5 and java.max() < 100
    assert c.min() >= 0 and c.max() <= 999 and np.all(c == np.floor(c))
    # chi-square over 10 equal bins stays far below a gross-bias level
    for values, lo, hi in ((java, 5, 100), (c, 0, 1000)):
        hist, _ = np.histogram(values, bins=10, range=(lo, hi))
        exp = len(values) / 10
        assert ((hist - exp) ** 2 / exp).sum() < 40


def test_same_rows_under_any_partitioning(spark):
    a = gen.generate_events(_sources(spark), count=COUNT, block=777, partitions=3)
    b = gen.generate_events(_sources(spark), count=COUNT, block=5000, partitions=11)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_burst_timestamps_small_case(spark):
    df = spark.range(12).withColumnRenamed("id", "event_id")
    out = gen.burst_timestamps(df, burst_size=2, spike_length=4, spike_factor=2, gap_ms=1, start_ms=0)
    assert [r.ts_ms for r in out.orderBy("event_id").collect()] == [0, 0, 0, 0, 1, 1, 2, 2, 3, 3, 3, 3]


def test_burst_timestamps_match_formula(spark):
    ids = spark.range(450_000).withColumnRenamed("id", "event_id")
    got = gen.burst_timestamps(ids).agg(F.sum("ts_ms"), F.min("ts_ms"), F.max("ts_ms")).collect()[0]
    con = duck(data_dir("sf0.01"))
    exp = con.execute("""SELECT sum(ts), min(ts), max(ts) FROM (SELECT 1777881600000 + ((i // 200000) * 300000
        + least(i % 200000, 100000) + greatest(i % 200000 - 100000, 0) * 2) // 2 AS ts FROM range(0, 450000) t(i))""").fetchone()
    assert tuple(int(x) for x in got) == tuple(int(x) for x in exp)


def test_wire_lines_parse_back(spark):
    ev = gen.burst_timestamps(gen.generate_events(_sources(spark), count=2000))
    lines = gen.wire_lines(ev)
    sent = lines.select("line", F.struct("key", "price", "ts_ms").alias("sent"))
    bad = with_event_fields(sent).where(~F.col("ok") | (F.struct("key", "price", "ts_ms") != F.col("sent")))
    assert bad.count() == 0
    java = lines.where(F.col("profile") == "java").select("line").first()[0]
    assert java.startswith('{ "key":"K') and '"ts": "' in java


def test_join_benchmark_sides(spark):
    sides = source_sides(_sources(spark)).toPandas()
    assert set(sides["side"]) == {"left", "right"}
    assert (sides["side"] == "left").sum() == 8


def test_burst_timestamps_query_matches_sql(spark):
    from tidewatch.plans import generator as gp
    tables = data_dir("sf0.01")
    got = (gp.burst_timestamps(spark, tables).groupBy("source_id")
           .agg(F.count("*").alias("n"), F.sum("ts_ms").alias("s"),
                F.sum(F.col("ts_ms") * F.col("event_id") % 1000003).alias("h"))
           .orderBy("source_id").collect())
    exp = duck(tables).execute(f"""SELECT source_id, count(*), sum(ts_ms), sum((ts_ms * event_id) % 1000003)
        FROM ({gp.BURST_TIMESTAMPS_SQL}) GROUP BY 1 ORDER BY 1""").fetchall()
    assert [tuple(int(v) for v in r) for r in got] == [tuple(int(v) for v in r) for r in exp]
