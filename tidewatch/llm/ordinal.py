"""Quality classifier: ordinal cumulative-link regression on graded ratings over hashed text features."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.labelled import labelled_sample
from tidewatch.llm.words import slices, text_bytes

BITS = 16
SCORES = "doc_id long, expected_grade double, p_usable double, p_best double"


def hashed_grams(data: np.ndarray) -> np.ndarray:
    """The hash bucket of the four bytes that start at each byte."""
    padded = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.uint32)
    gram = padded[:-3] | padded[1:-2] << 8 | padded[2:-1] << 16 | padded[3:] << 24
    return (gram * np.uint32(2654435761)) >> np.uint32(32 - BITS)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class OrdinalModel:
    """One weight per feature and ordered thresholds: P(grade > k) = sigmoid(score - threshold[k])."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, column: pa.Array) -> np.ndarray:
        """P(grade > k) for every text and k; an empty text scores 0."""
        data, off = text_bytes(column)
        sums = np.concatenate([[0.0], np.cumsum(self.weights[hashed_grams(data)])])
        score = np.diff(sums[off]) / np.maximum(np.diff(off), 1)
        return _sigmoid(score[:, None] - self.thresholds[None, :])


def fit_ordinal(texts: list[str], grades: np.ndarray, n_grades: int, steps: int = 100,
                penalty: float = 1e-7) -> OrdinalModel:
    """Fit by full-batch gradient steps (Adam) on the negative log-likelihood of the grades.

    The thresholds are the first one plus positive gaps, so they stay ordered. Without texts all grades are as likely.
    """
    size, cuts = 1 << BITS, n_grades - 1
    if not texts:
        return OrdinalModel(np.zeros(size), -np.log(np.arange(cuts, 0, -1) / np.arange(1, n_grades)))
    row, bucket, value = [], [], []
    for i, text in enumerate(texts):
        grams, counts = np.unique(hashed_grams(np.frombuffer(text.encode(), np.uint8)), return_counts=True)
        row.append(np.full(len(grams), i, np.int32))
        bucket.append(grams.astype(np.int32))
        value.append((counts / counts.sum()).astype(np.float32))
    row, bucket, value = map(np.concatenate, (row, bucket, value))
    share = [(np.mean(grades > k) * len(grades) + 1) / (len(grades) + 2) for k in range(cuts)]
    start = np.log((1 - np.array(share)) / share)
    gaps = np.log(np.maximum(np.diff(start), 1e-2))
    params = np.concatenate([np.zeros(size), start[:1], gaps])
    first, second = np.zeros_like(params), np.zeros_like(params)
    for t in range(1, steps + 1):
        w, theta = params[:size], np.cumsum(np.concatenate([params[size:size + 1], np.exp(params[size + 1:])]))
        score = np.bincount(row, value * w[bucket], len(texts))
        above = np.column_stack([np.ones(len(texts)), _sigmoid(score[:, None] - theta), np.zeros(len(texts))])
        slope = above * (1 - above)
        each = np.arange(len(texts))
        p = np.maximum(above[each, grades] - above[each, grades + 1], 1e-9)
        pull = (slope[each, grades] - slope[each, grades + 1]) / p / len(texts)
        by_cut = np.zeros(cuts)
        for k in range(cuts):
            by_cut[k] = (np.sum(slope[grades == k + 1, k + 1] / p[grades == k + 1])
                         - np.sum(slope[grades == k, k + 1] / p[grades == k])) / len(texts)
        later = np.cumsum(by_cut[::-1])[::-1]
        grad = np.concatenate([penalty * w - np.bincount(bucket, value * pull[row], size), later[:1],
                               later[1:] * np.exp(params[size + 1:])])
        first, second = 0.9 * first + 0.1 * grad, 0.99 * second + 0.01 * grad**2
        rate = np.where(np.arange(len(params)) < size, 2.0, 0.05)
        params -= rate * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.99**t)) + 1e-9)
    return OrdinalModel(params[:size], np.cumsum(np.concatenate([params[size:size + 1], np.exp(params[size + 1:])])))


def graded(quality: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Grade 0: unusable; 1: usable, but toxic; 2: usable and clean."""
    return np.where(quality == 0, 0, np.where(toxic == 1, 1, 2)).astype(np.int64)


def classify_quality(documents: DataFrame, labels: DataFrame, training_rows: int = 4096,
                     least_usable: float = 0.35) -> DataFrame:
    """Expected grade and tail probabilities of every whole text.

    Returns doc_id, expected_grade (0 to 2), p_usable = P(grade >= 1), p_best = P(grade = 2) and kept, which is
    p_usable >= ``least_usable``. The model is fitted on at most ``training_rows`` labelled texts, drawn by a hash of
    their ids. A null text counts as empty, and empty texts get the probabilities of a score of 0 and are not kept.
    Repeated rows score alike, and other columns are ignored. Without labels every grade is as likely as any other.
    """
    sample = labelled_sample(documents, labels, training_rows)
    sample = sample[sample["text"].str.len() > 0]
    model = fit_ordinal(sample["text"].tolist(), graded(sample["quality"].to_numpy(), sample["toxic"].to_numpy()), 3)
    model.weights = model.weights.astype(np.float32)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            tails = model.tails(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, (tails.sum(1), tails[:, 0], tails[:, 1]))],
                                             names=["doc_id", "expected_grade", "p_usable", "p_best"])

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    filled = texts.withColumn("blank", F.length("text") == 0)
    scored = filled.where("not blank").mapInArrow(score, SCORES).withColumn("kept", F.col("p_usable") >= least_usable)
    at_zero = _sigmoid(-model.thresholds)
    empty = filled.where("blank").select("doc_id", F.lit(float(at_zero.sum())), F.lit(float(at_zero[0])),
                                         F.lit(float(at_zero[1])), F.lit(False))
    return scored.union(empty)
