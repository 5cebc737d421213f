"""Prepare a training corpus: drop bad documents, keep one of each near-duplicate group, pack what remains.

``STAGES`` lists the steps in order. Each takes (spark, docs, tables_dir) and returns a DataFrame; all but the last
return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.jaccard import near_duplicates
from tidewatch.llm.ordinal import classify_quality
from tidewatch.llm.outliers import quality_rules
from tidewatch.llm.packing import pack_documents
from tidewatch.llm.queries import vocabulary_path
from tidewatch.llm.storage import Workspace


def _select(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id is in ``ids``, with all their columns."""
    wanted = ids.select(F.col("doc_id").alias("_wanted")).distinct()
    return docs.join(wanted, docs["doc_id"] == wanted["_wanted"], "left_semi")


def drop_outliers(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that pass the fixed rules and resemble others of their language and source."""
    return _select(docs, quality_rules(spark, docs).where("kept"))


def drop_unusable(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier, fitted on the labelled ones, finds usable."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return _select(docs, classify_quality(docs, labels).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every near-duplicate group; of repeated rows, one."""
    return _select(docs, near_duplicates(docs).where("doc_id = class_id")).dropDuplicates(["doc_id"])


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every piece of every document its place in a training sequence of 1024 tokens."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("quality rules", drop_outliers),
    ("quality classifier", drop_unusable),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the documents, each on what its predecessor wrote."""
    space = Workspace(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = space.table(stage(spark, docs, tables_dir))
    return docs
