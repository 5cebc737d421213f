"""A bounded sample of labelled documents for fitting classifiers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, rows: int, where: Column | None = None,
                    longest: int = 100_000) -> pd.DataFrame:
    """At most ``rows`` labelled texts of at most ``longest`` characters, the same ones on every run.

    ``where`` is a condition on the labels. Rows with a null id, label or text are not used; of repeated ids, one is.
    """
    known = labels.where("doc_id is not null and quality is not null and toxic is not null")
    known = known.where(where) if where is not None else known
    drawn = (known.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = texts.where(F.length("text") <= longest).join(F.broadcast(drawn), "doc_id").toPandas()
    return found.sort_values(["doc_id", "text"]).drop_duplicates("doc_id").reset_index(drop=True)
