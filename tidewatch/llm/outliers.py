"""Quality rules: fixed rules on a text's words, then robust multivariate outliers per language and source."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.storage import Workspace
from tidewatch.llm.words import Words, mix, slices

#: Transformed statistics: log word length, then log rates per word of symbols, capitals, marks and repeated words.
STATS = ["z_length", "z_symbols", "z_capitals", "z_marks", "z_repeats"]
#: The smallest standard deviation believed of each statistic, so that constant ones do not reject near misses.
FLOORS = [0.06, 0.10, 0.10, 0.10, 0.25]
#: Words added to each text's length, which damps the chance swings of short texts.
PRIOR_WORDS = 30.0
#: Added to rates per word before their logarithm is taken, so that texts with none of something are alike.
LEAST_RATE = 0.1
#: The group of all documents; no language has this name.
EVERYTHING = "\x00\x00"
SYMBOLS = b"#*$%&|<>"
MARKS = b"!?#*$%&|<>=+_~^{}[]\\/"
STAT_SCHEMA = ("doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, "
               "n_dup_lines long, n_repeat_words long, " + ", ".join(f"{c} double" for c in STATS))


def _table(chars: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars)] = True
    return out


def repeated_words(words: Words, size: int = 5) -> np.ndarray:
    """Per row, the words that lie in a window of ``size`` words found at least twice in the row."""
    out = np.zeros(words.rows, np.int64)
    keys, place = words.windows(size)
    if len(keys):
        row = words.row_of_words()
        keys = mix(keys + row[place].astype(np.uint64))
        order = np.argsort(keys)
        same = keys[order[1:]] == keys[order[:-1]]
        twice = np.zeros(len(keys), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        covered = np.zeros(len(words.hashes) + size, bool)
        for k in range(size):
            covered[place[twice] + k] = True
        out += np.bincount(row[covered[:len(row)]], minlength=words.rows)
    return out


def repeated_lines(words: Words) -> np.ndarray:
    """Per row, the lines holding a word that equal an earlier line of the row."""
    n = len(words.data)
    breaks = np.flatnonzero(words.data == 10)
    start = np.unique(np.concatenate([words.off[:-1], breaks + 1]))
    start = start[start < n]
    if not len(start):
        return np.zeros(words.rows, np.int64)
    end = np.append(start[1:], n)
    end = end - ((words.data[end - 1] == 10) & (end > start))
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[filled], end[filled]
    row = np.searchsorted(words.off, start, "right") - 1
    keys = mix(words.hash_spans(start, end) + row.astype(np.uint64))
    _, first = np.unique(keys, return_index=True)
    return np.bincount(row, minlength=words.rows) - np.bincount(row[first], minlength=words.rows)


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    symbols, marks = _table(SYMBOLS), _table(MARKS)
    capitals = np.zeros(256, bool)
    capitals[65:91] = True
    for batch in slices(batches):
        w = Words(batch.column("text"))
        n = w.counts()
        chars = w.per_row(w.inside & ((w.data & 0xC0) != 0x80))
        n_symbols = w.per_row(symbols[w.data])
        repeats = repeated_words(w)
        letters = np.maximum(chars, 1)
        rate = lambda x: np.log(x / (n + PRIOR_WORDS) + LEAST_RATE)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("lang"), batch.column("source"), pa.array(n), pa.array(chars),
            pa.array(n_symbols), pa.array(repeated_lines(w)), pa.array(repeats),
            pa.array(np.log((chars + PRIOR_WORDS * 5) / (n + PRIOR_WORDS))),
            pa.array(rate(n_symbols)),
            pa.array(rate(w.per_row(capitals[w.data]) * 5 * n / letters)),
            pa.array(rate(w.per_row(marks[w.data]))),
            pa.array(rate(repeats)),
        ], names=[x.split()[0] for x in STAT_SCHEMA.split(", ")])


def text_statistics(documents: DataFrame) -> DataFrame:
    """Word statistics and transformed statistic vectors of whole texts; a null text has no words."""
    columns = [F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"),
               F.col("source").cast("string")]
    return documents.select(*columns).mapInArrow(_statistics, STAT_SCHEMA)


def _distance() -> F.Column:
    """Squared Mahalanobis distance from the columns ``center`` and ``precision`` (row by row)."""
    p = len(STATS)
    gap = [F.col(c) - F.col("center")[i] for i, c in enumerate(STATS)]
    terms = [gap[i] * gap[j] * F.col("precision")[i * p + j] * (1 if i == j else 2) for i in range(p) for j in range(i, p)]
    return sum(terms[1:], terms[0])


def _inverse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    p = len(STATS)
    for rows in batches:
        out = []
        for cov in rows["cov"]:
            full = np.zeros((p, p))
            full[np.triu_indices(p)] = np.nan_to_num(np.asarray(cov, float))
            full = full + full.T - np.diag(np.diag(full))
            out.append(np.linalg.inv(full + np.diag(np.square(FLOORS))).ravel().tolist())
        yield rows[["grp", "center"]].assign(precision=out)


def covariance_estimates(space: Workspace, stats: DataFrame, coverage: float = 0.75, steps: int = 4) -> DataFrame:
    """Minimum-covariance-determinant estimates of each group ``grp``: its center and inverse covariance.

    Starts from medians and absolute deviations. Each step keeps the ``coverage`` share of the group's rows that lie
    nearest and takes their mean and covariance, which never raises the determinant. Every step aggregates all rows
    with partial sums, so a group of any size is spread over all tasks. Per-group results are written tables: Spark
    knows their size and broadcasts small ones, instead of gathering a large group's rows in one task to join them.
    """
    medians = space.table(stats.groupBy("grp").agg(
        F.array(*[F.percentile_approx(c, 0.5, 1000) for c in STATS]).alias("center")))
    spread = stats.join(medians, "grp").groupBy("grp", "center").agg(*[
        (1.4826 * F.percentile_approx(F.abs(F.col(c) - F.col("center")[i]), 0.5, 1000)).alias(c)
        for i, c in enumerate(STATS)])
    diagonal = [F.pow(F.col(c), 2) if i == j else F.lit(0.0)
                for i, c in enumerate(STATS) for j in range(i, len(STATS))]
    schema = "grp string, center array<double>, precision array<double>"
    model = space.table(spread.select("grp", "center", F.array(*diagonal).alias("cov")).mapInPandas(_inverse, schema))
    pairs = [(a, b) for i, a in enumerate(STATS) for b in STATS[i:]]
    for _ in range(steps):
        placed = stats.join(model, "grp").withColumn("d2", _distance())
        cut = space.table(placed.groupBy("grp").agg(F.percentile_approx("d2", coverage, 1000).alias("cut")))
        near = placed.join(cut, "grp").where("d2 <= cut")
        moments = near.groupBy("grp").agg(F.array(*[F.avg(c) for c in STATS]).alias("center"),
                                          F.array(*[F.covar_pop(a, b) for a, b in pairs]).alias("cov"))
        model = space.table(moments.mapInPandas(_inverse, schema))
    return model


def quality_rules(spark: SparkSession, documents: DataFrame, max_distance: float = 200.0,
                  least_rows: int = 200) -> DataFrame:
    """Judge every document by fixed rules and by how far its statistics lie from those of its peers.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, distance, kept.
    ``base_failed``: under 10 words, or over a fifth of the words in repeated 5-word windows. ``distance`` is the
    squared Mahalanobis distance from the robust estimate of the document's language and source, in units in which
    half of its group lie within the median of the chi-squared distribution; over ``max_distance`` rejects. Groups
    below ``least_rows`` rows use the estimate of their whole language, small languages that of all documents.

    A null or empty text has no words and fails. Null languages and sources form groups of their own. Repeated rows
    are judged alike, an empty table gives no rows, and other columns are ignored.
    """
    space = Workspace(spark, "quality-rules")
    stats = space.table(text_statistics(documents))
    name = lambda *c: F.concat_ws("\x1f", *[F.coalesce(x, F.lit("\x00")) for x in c])
    levels = F.array(name("lang", "source"), name("lang"), F.lit(EVERYTHING))
    members = stats.where("n_words >= 10").withColumn("grp", F.explode(levels))
    large = space.table(members.groupBy("grp").count().where((F.col("count") >= least_rows) | (F.col("grp") == EVERYTHING)).select("grp"))
    own, tongue = large.select(F.col("grp").alias("own")), large.select(F.col("grp").alias("tongue"))
    grouped = (stats.withColumn("own_key", name("lang", "source")).withColumn("tongue_key", name("lang"))
               .join(own, F.col("own") == F.col("own_key"), "left")
               .join(tongue, F.col("tongue") == F.col("tongue_key"), "left")
               .withColumn("grp", F.coalesce("own", "tongue", F.lit(EVERYTHING)))
               .drop("own", "tongue", "own_key", "tongue_key"))
    used = space.table(grouped.select("grp").distinct())
    members = space.table(members.select("grp", *STATS).join(used, "grp", "left_semi"))
    model = covariance_estimates(space, members)
    middle = space.table(members.join(model, "grp").withColumn("d2", _distance()).groupBy("grp").agg(
        F.percentile_approx("d2", 0.5, 1000).alias("middle")))
    placed = grouped.join(model, "grp", "left").withColumn("d2", _distance())
    p = len(STATS)
    scale = F.greatest(F.col("middle") / (p * (1 - 2 / (9 * p)) ** 3), F.lit(0.2))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (placed.join(middle, "grp", "left")
            .withColumn("base_failed", failed)
            .withColumn("distance", F.col("d2") / scale)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    "distance", (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= max_distance)).alias("kept")))
