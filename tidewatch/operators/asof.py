"""Joining two series on the latest earlier time instead of an equal one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def latest_before(left: DataFrame, right: DataFrame, by, on: str, values) -> DataFrame:
    """Give every row of ``left`` the ``values`` of the latest ``right`` row at or before it, within its ``by`` group.

    ``left`` keeps all its rows; without an earlier ``right`` row the values are null. A value that is null on the right is
    taken as null, not looked for further back. If several right rows share the latest time, any of them may count. Both
    sides are sorted together once per group, so no pairs are formed; groups are to be series that one task can sort, such
    as counts per second.
    """
    by, values = list(by), list(values)
    marked = left.withColumn("_left", F.lit(True)).unionByName(
        right.select(*by, on, F.struct(*values).alias("_values"), F.lit(False).alias("_left")), allowMissingColumns=True)
    earlier = Window.partitionBy(*by).orderBy(on, "_left").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (marked.withColumn("_values", F.last("_values", ignorenulls=True).over(earlier)).where("_left")
                  .select(*left.columns, *[F.col("_values")[v].alias(v) for v in values]))
