"""Toxicity: class-conditional Kneser-Ney models, compared by length-normalised likelihood over whole texts and passages."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.labelled import labelled_sample
from tidewatch.llm.words import Words, mix, slices

PASSAGE_WORDS = 2
SCORES = "doc_id long, score double"


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Values of sorted ``keys``; 0 where a key is absent."""
    if not len(keys):
        return np.zeros(len(wanted), values.dtype)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def discounts(counts: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    n = [np.sum(counts == k) + 0.5 for k in (1, 2, 3, 4)]
    y = n[0] / (n[0] + 2 * n[1])
    off = [0.0] + [k + 1 - (k + 2) * y * n[k + 1] / n[k] for k in range(3)]
    return np.clip(off, [0, 0.1, 0.1, 0.1], [0, 0.98, 1.9, 2.8])


def _kept(counts: np.ndarray, off: np.ndarray) -> np.ndarray:
    return counts - off[np.minimum(counts, 3).astype(np.int64)]


def words_before(words: Words) -> np.ndarray:
    """The word before each word; the first word of a text follows a start mark."""
    before = np.concatenate([np.zeros(1, np.uint64), words.hashes[:-1]]) if len(words.hashes) else words.hashes
    before = before.copy()
    starts = words.first[:-1]
    before[starts[starts < len(before)]] = 0
    return before


@dataclass
class KneserNey:
    """Word models of class 0 (ordinary) and 1 (toxic) from continuation counts, with a level that both share.

    A word counts once for each different word it follows, so that a passage copied many times counts once. What is
    taken off the counts goes to the shared level, in which a word counts once for each class that uses it: a word
    that is frequent in one class alone stays rare in the other. Both classes give the shared level the same weight,
    so an unknown word speaks for neither.
    """

    words: np.ndarray
    counts: np.ndarray
    off: np.ndarray
    novelty: float

    @staticmethod
    def fit(uses: np.ndarray, words: np.ndarray, toxic: np.ndarray) -> "KneserNey":
        """``uses`` has equal keys where a class repeats a word after the same word."""
        _, first = np.unique(uses, return_index=True)
        toxic = toxic[first]
        word, place = np.unique(words[first], return_inverse=True)
        counts = np.column_stack([np.bincount(place[toxic == k], minlength=len(word)) for k in (0, 1)])
        off = discounts(counts)
        return KneserNey(word, counts, off, float((counts - _kept(counts, off)).sum() + 1) / (counts.sum() + 1))

    def log_ratio(self, words: np.ndarray) -> np.ndarray:
        """log P(word | class 1) - log P(word | class 0)."""
        own = [_lookup(self.words, self.counts[:, k], words) for k in (0, 1)]
        shared = np.maximum((own[0] > 0) + 0.0 + (own[1] > 0), 1) / (np.sum(self.counts > 0) + 1)
        logs = [np.log(_kept(own[k], self.off) / (self.counts[:, k].sum() + 1) + self.novelty * shared) for k in (0, 1)]
        return logs[1] - logs[0]

    def evidence(self, words: Words) -> np.ndarray:
        """Per row, the mean log ratio of the whole text, and the largest one of any ``PASSAGE_WORDS`` words in it."""
        out = np.zeros((words.rows, 2))
        n = words.counts()
        if len(words.hashes):
            sums = np.concatenate([[0.0], np.cumsum(self.log_ratio(words.hashes))])
            last = np.repeat(words.first[1:], n)
            start = np.arange(len(words.hashes))
            start = np.maximum(np.minimum(start, last - PASSAGE_WORDS), np.repeat(words.first[:-1], n))
            end = np.minimum(start + PASSAGE_WORDS, last)
            means = (sums[end] - sums[start]) / (end - start)
            some = n > 0
            out[some, 0] = np.diff(sums[words.first])[some] / n[some]
            out[some, 1] = np.maximum.reduceat(means, words.first[:-1][some])
        return out


@dataclass
class ToxicityModel:
    language: KneserNey
    slopes: np.ndarray
    offset: float

    def score(self, column: pa.Array) -> np.ndarray:
        value = self.language.evidence(Words(column, fold=True)) @ self.slopes + self.offset
        return 1 / (1 + np.exp(-np.clip(value, -30, 30)))


def _word_batches(texts: pd.Series) -> Iterator[Words]:
    """The words of all texts, a bounded run of texts at a time."""
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string())], names=["text"])
    for part in slices(iter([batch])):
        yield Words(part.column("text"), fold=True)


def _fit_words(sample: pd.DataFrame) -> KneserNey:
    uses, words, toxic, done = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int8)], 0
    for part in _word_batches(sample["text"]):
        toxic.append(np.repeat(sample["toxic"].to_numpy(np.int8)[done:done + part.rows], part.counts()))
        uses.append(mix(words_before(part) * np.uint64(3) + part.hashes * np.uint64(2) + toxic[-1].astype(np.uint64)))
        words.append(part.hashes)
        done += part.rows
    return KneserNey.fit(np.concatenate(uses), np.concatenate(words), np.concatenate(toxic))


def fit_toxicity(sample: pd.DataFrame) -> ToxicityModel:
    """Fit the score's scale on half of the labelled texts with word models of the other half, then those of all."""
    language, rest = _fit_words(sample[::2]), sample[1::2]
    x = np.concatenate([np.zeros((0, 2)), *map(language.evidence, _word_batches(rest["text"]))])
    x = np.column_stack([x, np.ones(len(x))])
    y = rest["toxic"].to_numpy(dtype=np.int64)
    scale = np.array([0.0, 1.0, np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))])
    for _ in range(50 if 0 < y.sum() < len(y) else 0):  # Newton steps of a ridge-penalised logistic fit
        p = 1 / (1 + np.exp(-np.clip(x @ scale, -30, 30)))
        w = p * (1 - p) + 1e-6
        ridge = np.array([0.1, 0.1, 0.0])
        step = np.linalg.solve((x * w[:, None]).T @ x + np.diag(ridge + 1e-9), x.T @ (y - p) - ridge * scale)
        scale = scale + np.clip(step, -1, 1)
    return ToxicityModel(_fit_words(sample), scale[:2], float(scale[2]))


def score_toxicity(documents: DataFrame, labels: DataFrame, training_rows: int = 5000,
                   predict_at: float = 0.3) -> DataFrame:
    """Score every whole text for toxicity.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 if score >= ``predict_at``). Held out are the rows whose
    CRC-32 of the id as text leaves 2 when divided by 4; their labels are never read. The models are fitted on at most
    ``training_rows`` other labelled texts, of at most 100,000 characters, drawn by a hash of their ids. A score
    weighs the whole text against its most toxic passage, so that length does not dilute it. Null and empty texts have no passage and score as a neutral one.
    Repeated rows score alike; other columns are ignored.
    """
    part = F.crc32(F.col("doc_id").cast("string")) % 4
    model = fit_toxicity(labelled_sample(documents, labels, training_rows, part != 2))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(batch.column("text")))],
                                             names=["doc_id", "score"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(score, SCORES).select(
        "doc_id", F.coalesce(part == 2, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= predict_at).cast("int").alias("predicted"))
