"""Passages that repeat themselves word for word: found, measured and reduced to their first period.

A run is a stretch of words in which the words ``period`` apart are equal, taken as long as possible. The search seeds and
extends diagonals. A run of at least four periods shares at least three with itself shifted by one, so every n-gram of up
to three periods occurs in it again one period later. For periods over n / 2 and up to n, the n-grams of n words are the
seeds: an occurrence and the next one in the same text, at most n words apart, lie on the diagonal of that lag. Each
diagonal is extended once, from the first seed that the previous extension on it has not covered.

The n-grams are indexed for n = 1, 2, 4 and so on. An n-gram is named by the names of its halves, so equal names mean equal
words, and only n-grams that occur again in their text are carried on to the next size. In ordinary prose few are left
after two or three sizes. Texts are independent of each other, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.words import Words, slices

LEAST_WORDS = 6
LEAST_PERIODS = 4

_RUNS = "array<struct<start:long,length:long,period:long>>"


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of keys that occur more than once, and a name from 0 on for each such place."""
    _, names, counts = np.unique(keys, return_inverse=True, return_counts=True)
    places = np.flatnonzero(counts[names] > 1)
    return places, names[places]


def runs_of_words(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    """All runs in the texts of a batch, given each word's hash and the row of its text, both in order.

    Returns start, length and period, one run a line; starts count from the batch's first word. Sorted by start and period.
    """
    n, size, found = len(hashes), 1, [np.zeros((0, 3), np.int64)]
    _, words = np.unique(hashes, return_inverse=True)
    places, names = _repeated(words * (int(row[-1]) + 1 if n else 1) + row)
    while len(places):
        order = np.argsort(names, kind="stable")
        again = names[order[1:]] == names[order[:-1]]
        lag = np.zeros(len(places), np.int64)
        lag[order[:-1][again]] = (places[order[1:]] - places[order[:-1]])[again]
        seeds = np.flatnonzero((lag > size // 2) & (lag <= size))
        at, lag = places[seeds], lag[seeds]
        # a seed right behind another on its diagonal is covered by that one's extension
        new = np.ones(len(at), bool)
        new[1:] = (at[1:] != at[:-1] + 1) | (lag[1:] != lag[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(at))[:len(first)] - 1
        length = at[last] - at[first] + size + lag[first]
        long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * lag[first])
        found.append(np.stack([at[first], length, lag[first]], 1)[long])
        name = np.full(n + size, -1, np.int64)
        name[places] = names
        other = np.minimum(places + size, n - 1)
        whole = (name[places + size] >= 0) & (row[places] == row[other])
        places, other = places[whole], places[whole] + size
        kept, names = _repeated(name[places] * n + name[other])
        places, size = places[kept], 2 * size
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def find_runs(documents: DataFrame) -> DataFrame:
    """Find the runs of every whole text and cut each down to its first period.

    A run has at least 6 words and 4 periods. Returns per row doc_id; ``runs``, an array of start (a word's number from 0),
    length and period, by start and period; and ``collapsed``, the words that are left, joined by one space. A word goes if
    any run holds it behind its first period. Null and empty texts have no runs and an empty ``collapsed``. Repeated rows
    are each searched; an empty table gives no rows; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch.column("text"))
            runs = runs_of_words(words.hashes, words.row_of_words())
            edge = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
            np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(edge[:-1]) == 0
            bounds = np.searchsorted(runs[:, 0], words.first)
            raw, texts = words.data.tobytes(), []
            for d in range(words.rows):
                parts = raw[words.off[d]:words.off[d + 1]].split()
                if bounds[d] < bounds[d + 1]:
                    parts = [parts[i] for i in np.flatnonzero(kept[words.first[d]:words.first[d + 1]]).tolist()]
                texts.append(b" ".join(parts))
            start = runs[:, 0] - np.repeat(words.first[:-1], np.diff(bounds))
            items = pa.StructArray.from_arrays([pa.array(start), pa.array(runs[:, 1]), pa.array(runs[:, 2])], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), items), pa.array(texts, pa.binary()).cast(pa.string())],
                names=["doc_id", "runs", "collapsed"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, f"doc_id long, runs {_RUNS}, collapsed string")


def run_report(found: DataFrame) -> DataFrame:
    """Per document of ``find_runs`` the number of runs, the one with the most periods, and digests of all of it.

    Ties go to the run that starts first, then to the shorter period. Without a run its columns are null.
    """
    more = lambda best, run: run["length"] * best["period"] > best["length"] * run["period"]
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(more(best, run), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return (found.withColumn("best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
