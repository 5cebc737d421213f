"""Intermediate tables in the cluster's shared folder, so that a lost executor never repeats or loses work."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidewatch.session import work_path


class Workspace:
    """A new folder below ``spark.checkpoint.dir`` for one job's intermediate tables."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = work_path(spark, name)
        self.made = 0

    def path(self) -> str:
        """A path in the folder that nothing has used yet."""
        self.made += 1
        return f"{self.root}/{self.made:03d}"

    def table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return the written table, which has no lineage."""
        path = self.path()
        df.write.parquet(path)
        written = self.spark.read.schema(df.schema).parquet(path)
        written._work_path = path
        return written

    def dealt(self, df: DataFrame, by: str, parts: int) -> DataFrame:
        """Write ``df`` dealt to ``parts`` buckets by a column, so that later joins on it need not move it again.

        Only a catalog table remembers its buckets, so the folder is registered while the result is being looked up.
        """
        name = f"dealt_{uuid.uuid4().hex}"
        df.repartition(parts, by).write.bucketBy(parts, by).option("path", self.path()).saveAsTable(name)
        written = self.spark.table(name)
        written.schema  # looked up now, while the name exists
        self.spark.sql(f"DROP TABLE {name}")
        return written

    def drop(self, table: DataFrame) -> None:
        """Delete a table that this workspace wrote and nothing reads any more."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(table._work_path)
        path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
