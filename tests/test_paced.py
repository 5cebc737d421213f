import pytest

from tidewatch.plans.workloads import BENCHMARK_DISPATCH_SQL
from tidewatch.session import work_path
from tidewatch.streaming.compaction import MergedBatches


def test_batches_merge_while_they_are_written(spark):
    root = work_path(spark, "merged")
    table = MergedBatches(spark, root, lambda rows: rows.groupBy("id").sum("n").toDF("id", "n"), fan=2)
    for i in range(7):
        table.add(spark.createDataFrame([(i % 2, 1), (9, 1)], "id long, n long"), i)
    # a retry of the last batch replaces it
    table.add(spark.createDataFrame([(0, 1), (9, 1)], "id long, n long"), 6)
    assert [p.removeprefix(root) for p in table.pieces()] == ["/0-4", "/4-6", "/6-7"]
    assert {r["id"]: r["sum(n)"] for r in table.read().groupBy("id").sum("n").collect()} == {0: 4, 1: 3, 9: 7}
    # a merged piece whose write did not end is passed over
    spark._jvm.org.apache.hadoop.fs.Path(root).getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        spark._jvm.org.apache.hadoop.fs.Path(f"{root}/0-4/_SUCCESS"), False)
    assert [p.removeprefix(root) for p in table.pieces()] == ["/0-2", "/2-4", "/4-6", "/6-7"]
    assert table.read().groupBy().sum("n").first()[0] == 14
