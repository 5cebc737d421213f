"""Ingesting the endpoints' raw text feeds, as the engines under test read them.

A feed folder holds one folder per endpoint, named ``source_id=<id>``, to which text files are added. All that is known
about a line is its text and the endpoint that its folder names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.parsing import with_event_fields
from tidewatch.session import work_path
from tidewatch.sources.tables import read_lines, union_sources
from tidewatch.streaming.jobs import finish, start_available

_TYPED = "source_id long, key string, price double, ts_ms long, line string, ok boolean"


def endpoint_lines(spark: SparkSession, folders: list[str]) -> DataFrame:
    """All endpoints' lines below the feed ``folders`` as one stream: ``source_id, line``.

    Each feed folder is one source of the stream, so endpoints that are added to it later are read as well.
    """
    feeds = [read_lines(spark, folder, streaming=True, schema="value string, source_id long") for folder in folders]
    return union_sources(feeds).select("source_id", F.col("value").alias("line"))


def ingest_text_feeds(spark: SparkSession, folders: list[str], root: str | None = None) -> DataFrame:
    """Type every line that has arrived in the feed ``folders`` and return the events so far.

    Lines are parsed once and written to the table ``root/lines``: events where ``ok``, and below ``ok=false`` the quarantined
    lines with their text. Equal lines are events of their own. Call it again with the same ``root`` and folders to ingest what
    has been added since; nothing is lost or repeated.
    """
    root = root or work_path(spark, "text-feeds")
    typed = with_event_fields(endpoint_lines(spark, folders))
    typed = typed.select("source_id", "key", "price", "ts_ms", F.when(~F.col("ok"), F.col("line")).alias("line"), "ok")
    finish(start_available(typed, f"{root}/lines", f"{root}/checkpoints/lines", folders=["ok"]))
    return text_feed_lines(spark, root).where("ok").select("source_id", "key", "price", "ts_ms")


def text_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Everything that ``ingest_text_feeds`` has written below ``root``, quarantined lines included."""
    return spark.read.schema(_TYPED).parquet(f"{root}/lines")
