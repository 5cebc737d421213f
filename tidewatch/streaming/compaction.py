"""Per-batch tables of a stream that are merged while it runs, so that readers open few pieces however long it has run."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


class MergedBatches:
    """The output of micro-batches below one folder, where every ``fan`` neighbouring pieces are merged into a larger one.

    A piece covers the batches from its first number to before its last and is named by both. ``merge`` combines the rows of
    several pieces and must give the same result in any grouping. Pieces are merged when a later batch begins, as their own
    batches have been committed by then, and each row is rewritten once per level only. A piece counts once its write has
    succeeded; until then, and after a stop half-way, the smaller pieces are read. These stay in place.
    """

    def __init__(self, spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame], fan: int = 16):
        self.spark, self.path, self.merge, self.fan = spark, path, merge, fan

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Write the rows of a batch, replacing an earlier attempt, and merge what has become complete before it."""
        span = self.fan
        while batch_id and batch_id % span == 0:
            first = batch_id - span
            merged = self.merge(self.spark.read.parquet(*self._cover(first, batch_id, span // self.fan)))
            merged.write.mode("overwrite").parquet(self._piece(first, span))
            span *= self.fan
        rows.write.mode("overwrite").parquet(self._piece(batch_id, 1))

    def read(self) -> DataFrame:
        """The rows of all batches so far, from as few pieces as cover them."""
        return self.spark.read.parquet(*self.pieces())

    def pieces(self) -> list[str]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        listed = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
        end = max(int(piece.getPath().getName().split("-")[1]) for piece in listed)
        return self._cover(0, end, end)

    def _piece(self, first: int, span: int) -> str:
        return f"{self.path}/{first}-{first + span}"

    def _complete(self, piece: str) -> bool:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{piece}/_SUCCESS")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def _cover(self, first: int, end: int, largest: int) -> list[str]:
        """The largest complete pieces, of at most ``largest`` batches each, that cover the batches from ``first`` to before ``end``."""
        found = []
        while first < end:
            span = 1
            while span * self.fan <= min(largest, end - first) and first % (span * self.fan) == 0:
                span *= self.fan
            while span > 1 and not self._complete(self._piece(first, span)):
                span //= self.fan
            found.append(self._piece(first, span))
            first += span
        return found
