"""Best-fit packing of documents into training sequences by repeated length patterns.

All documents are reduced to a histogram of piece lengths, which has at most one entry per possible length. Patterns of
a few lengths that fill a sequence are listed, their repeat counts are fitted to the histogram by non-negative least
squares and rounded down, and what remains is packed best-fit. Only then is each piece given its place, by its rank
among the pieces of its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.bpe import document_pieces
from tidewatch.llm.storage import Workspace

PATTERNS = 4000


def length_patterns(counts: np.ndarray, size: int, limit: int = PATTERNS) -> list[tuple[int, ...]]:
    """Patterns of two to four lengths that occur and together fill ``size`` exactly, at most ``limit``.

    Every length leads some patterns. Its partners are drawn by their frequency, as frequent lengths have to go
    somewhere, and the last partner is the one that fills the sequence.
    """
    present = np.flatnonzero(counts[:size]).tolist()
    rng = np.random.default_rng(7)
    share = counts[present] / max(counts[present].sum(), 1) if present else np.zeros(0)
    found: dict[tuple[int, ...], None] = {}
    each = max(1, limit // max(len(present), 1))
    for lead in present:
        for _ in range(each):
            pattern, left = [lead], size - lead
            for more in rng.choice(present, 2, p=share).tolist() if rng.random() < 0.8 else []:
                if more < left:
                    pattern.append(more)
                    left -= more
            if 0 < left < size and counts[left]:
                found[tuple(sorted([*pattern, left], reverse=True))] = None
    return list(found)


def fit_repeats(patterns: list[tuple[int, ...]], counts: np.ndarray, steps: int = 300) -> np.ndarray:
    """Repeat counts x >= 0 that bring the lengths used by all patterns close to ``counts``, by least squares.

    Projected gradient steps with momentum on |Ax - counts|^2, where A holds how often each pattern uses each length.
    """
    x = np.zeros(len(patterns))
    if not patterns:
        return x
    which = np.repeat(np.arange(len(patterns)), [len(p) for p in patterns])
    length = np.concatenate([np.array(p) for p in patterns])
    uses = lambda v: np.bincount(length, v[which], len(counts))
    back = lambda r: np.bincount(which, r[length], len(patterns))
    v = np.random.default_rng(7).random(len(patterns))
    for _ in range(20):
        v = back(uses(v))
        bound = np.linalg.norm(v)
        v /= bound
    y, t = x, 1.0
    for _ in range(steps):
        new = np.maximum(y - back(uses(y) - counts) / (1.05 * bound), 0)
        after = (1 + np.sqrt(1 + 4 * t * t)) / 2
        y, x, t = new + (t - 1) / after * (new - x), new, after
    return x


def plan_packing(counts: np.ndarray, size: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns and their repeat counts that use every length exactly as often as ``counts`` says."""
    left = counts.astype(np.int64).copy()
    plan: list[tuple[tuple[int, ...], int]] = []

    def use(pattern: tuple[int, ...], times: int) -> None:
        if times > 0:
            plan.append((pattern, int(times)))
            for n in pattern:
                left[n] -= times

    def fits(pattern: tuple[int, ...]) -> int:
        return min(left[n] // pattern.count(n) for n in set(pattern))

    use((size,), left[size])
    for _ in range(3):
        patterns = length_patterns(left, size)
        repeats = np.floor(fit_repeats(patterns, left.astype(float)))
        for k in np.argsort(-repeats):
            use(patterns[k], min(int(repeats[k]), fits(patterns[k])))
    while left.any():
        pattern, room, spare = [], size, left.copy()
        while room and (rest := np.flatnonzero(spare[:room + 1])).size:
            pattern.append(int(rest[-1]))
            spare[rest[-1]] -= 1
            room -= int(rest[-1])
            if room and not spare[room] and room > 1:
                low = np.flatnonzero(spare[1:room])
                pair = low[(spare[room - 1 - low] > (low + 1 == room - 1 - low))] + 1 if len(low) else low
                if len(pair):
                    pattern += [int(pair[-1]), room - int(pair[-1])]
                    break
        use(tuple(pattern), fits(tuple(pattern)))
    return plan


def _places(plan: list[tuple[tuple[int, ...], int]], size: int) -> tuple[np.ndarray, ...]:
    """For each length, which ranks go to which sequences and offsets: start keys, first sequences, offsets."""
    used, rows, sequence = np.zeros(size + 1, np.int64), [], 0
    for pattern, times in plan:
        offset = 0
        for n in pattern:
            rows.append((n, used[n], sequence, offset))
            used[n] += times
            offset += n
        sequence += times
    rows.sort()
    table = np.array(rows, np.int64).reshape(-1, 4)
    return table[:, 0], table[:, 1], table[:, 2], table[:, 3]


def pack_documents(documents: DataFrame, vocabulary: str, size: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack all documents into as few sequences of at most ``size`` tokens as the plan finds.

    A document is its ids and then ``end_id``; a null or empty text is ``end_id`` alone. Only documents longer than
    ``size`` are cut, into pieces of ``size`` tokens of which the first may be shorter. Returns doc_id, piece, start
    (the document's ids before it), length, ids_crc32, sequence_id and offset. Repeated rows are packed as often as
    they occur, an empty table gives no rows, and other columns are ignored.

    Pieces are sorted by length over all tasks, so a piece's rank within its length follows from its place in its
    partition and two small tables: rows per partition and rows per length. A length that a third of all pieces share
    is spread over many partitions.
    """
    space = Workspace(documents.sparkSession, "packing")
    pieces = space.table(document_pieces(documents, vocabulary, size, end_id))
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = pieces.repartitionByRange(parts, "length", "doc_id", "piece").sortWithinPartitions("length", "doc_id", "piece")
    placed = space.table(ordered.withColumn("place", F.monotonically_increasing_id()))
    counts = np.zeros(size + 1, np.int64)
    for row in placed.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    part = F.shiftright("place", 33)
    sizes = {r["part"]: r["count"] for r in placed.groupBy(part.alias("part")).count().collect()}
    before = np.zeros(max(sizes, default=0) + 2, np.int64)
    for k, n in sizes.items():
        before[k + 1] = n
    before = np.cumsum(before)
    length, rank, sequence, offset = _places(plan_packing(counts, size), size)
    shorter = np.concatenate([[0], np.cumsum(counts)])
    key = shorter[length] + rank

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("place").to_numpy(zero_copy_only=False)
            at = before[place >> 33] + (place & ((1 << 33) - 1))
            k = np.searchsorted(key, at, "right") - 1
            keep = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays([*keep, pa.array(sequence[k] + at - key[k]), pa.array(offset[k])],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return placed.mapInArrow(assign, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                     "sequence_id long, offset long")
