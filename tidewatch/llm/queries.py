"""The operators applied to a folder of tables: ``documents``, ``labels``, ``embeddings``, ``pages`` and ``benchmark``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.bpe import document_digests
from tidewatch.llm.jaccard import near_duplicates
from tidewatch.llm.ordinal import classify_quality
from tidewatch.llm.outliers import quality_rules
from tidewatch.llm.packing import pack_documents
from tidewatch.llm.suffix_tree import score_texts
from tidewatch.llm.topk import top_inner_products
from tidewatch.llm.toxicity import score_toxicity
from tidewatch.llm.warc import archive_pages
from tidewatch.llm.winnowing import find_passages


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary_path() -> str:
    """The byte-level vocabulary of 50,000 tokens in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest inner products of every 50th vector with all others."""
    return top_inner_products(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected quality grade of every document, and whether it is kept."""
    return classify_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and the verdict of the quality rules."""
    return quality_rules(spark, _table(spark, tables_dir, "documents"))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to, and its number of links."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    return document_digests(_table(spark, tables_dir, "documents"), vocabulary_path())


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training sequence and the place in it of every piece of every document."""
    return pack_documents(_table(spark, tables_dir, "documents"), vocabulary_path())


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document."""
    return score_toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every page was stored in WARC archives, as read back from them."""
    return archive_pages(spark, _table(spark, tables_dir, "pages"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log probability of every document under word counts and under the suffix tree."""
    return score_texts(_table(spark, tables_dir, "documents"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in passages of the benchmark, and a digest of the items they come from."""
    found = find_passages(spark, _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
