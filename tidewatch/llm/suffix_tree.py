"""Language-model scoring with a probabilistic suffix tree over words.

The root of the tree holds smoothed counts of every word in the training texts. Below it are contexts of one or more
preceding words. A context stays if its next words diverge enough from those of its shorter suffix. A word is scored by
the longest context that precedes it, which backs off to its suffixes.

The tree is never in one place. Chunks of texts ask for the totals of their runs of words, ranges of hashes add them up,
and the totals return to the chunks by a join. Chunks are written once, in buckets by their name, and stay where they are.
"""

from __future__ import annotations

import gc
import time
import zlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.storage import Workspace
from tidewatch.llm.words import Words, mix, slices

CHUNK_BYTES = 2_000_000
DEPTH = 3
#: A context stays if its next words have at least this many bits of divergence from its suffix's, over all its uses.
LEAST_BITS = 200.0
#: Contexts with fewer uses are not tested: at some 25 bits for each use they cannot reach ``LEAST_BITS``.
LEAST_USES = 8
#: Next words seen less often after a context leave their share to its suffix.
LEAST_NEXT = 2
BACK_OFF = 20.0
#: Divergence is added up in whole steps of this many to a bit, so that sums do not depend on their order.
STEPS = 16
#: A range of hashes adds up the runs of about this many tokens.
BUCKET_TOKENS = 4_000_000
END = np.uint64(0x2545F4914F6CDD1D)
CHUNKS = "chunk long, docs array<long>, held array<boolean>, sizes array<int>, vocab binary, tokens binary"
ASKED = "bucket int, chunk long, keys binary, uses binary"
TOTALS = "chunk long, bucket int, totals binary, kinds long"
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
          "score double")


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each run of texts as one row: its vocabulary, and tokens as places in the vocabulary."""
    name = TaskContext.get().partitionId() << 32
    for batch in slices(batches, limit=CHUNK_BYTES):
        words = Words(batch.column("text"), fold=True)
        sizes = words.counts() + 1
        stream = np.full(int(sizes.sum()), END)
        ends = np.cumsum(sizes) - 1
        inner = np.ones(len(stream), bool)
        inner[ends] = False
        stream[inner] = words.hashes
        vocab, tokens = np.unique(stream, return_inverse=True)
        row = lambda x, kind: pa.array([x], kind)
        yield pa.RecordBatch.from_arrays([
            row(name, pa.int64()), row(batch.column("doc_id").to_pylist(), pa.list_(pa.int64())),
            row(batch.column("held").to_pylist(), pa.list_(pa.bool_())), row(sizes.tolist(), pa.list_(pa.int32())),
            row(_gaps(vocab), pa.binary()), row(_pack(tokens, np.int32), pa.binary())],
            names=[c.split()[0] for c in CHUNKS.split(", ")])
        name += 1


def _planes(values: np.ndarray) -> bytes:
    """All first bytes, then all second bytes and so on, which compresses well if high bytes are alike."""
    return values.reshape(-1, 1).view(np.uint8).T.tobytes()


def _values(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _gaps(keys: np.ndarray) -> bytes:
    """Sorted keys as the steps between them."""
    return _planes(np.diff(keys, prepend=np.uint64(0)))


def _sorted(data: bytes) -> np.ndarray:
    return np.cumsum(_values(data, np.uint64), dtype=np.uint64)


def _pack(values: np.ndarray, kind: type) -> bytes:
    return zlib.compress(_planes(values.astype(kind)), 1)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    return _values(zlib.decompress(data), kind)


def _before(x: np.ndarray) -> np.ndarray:
    """The value of the token before each."""
    return np.concatenate([np.zeros(1, x.dtype), x[:-1]])


class Chunk:
    """A chunk's tokens, with an end token before the first, and the totals known of the runs that end at each.

    ``runs[k]`` has the keys of runs of ``k + 1`` tokens by their last token (0: the run would begin before the end
    token that precedes its text), and ``seen[k]`` how often training texts hold them. Keys of single words are odd.
    """

    def __init__(self, row: pa.RecordBatch):
        get = lambda c: row.column(c)[0].as_py()
        self.name, self.docs = get("chunk"), row.column("docs")[0].values
        self.sizes, self.held = np.array(get("sizes"), np.int64), np.array(get("held"), bool)
        self.starts = np.cumsum(self.sizes) - self.sizes
        vocab, tokens = _sorted(get("vocab")), _unpack(get("tokens"), np.int32)
        self.line = np.concatenate([[np.searchsorted(vocab, END)], tokens])
        self.trained = np.concatenate([[False], ~np.repeat(self.held, self.sizes)])
        place = np.concatenate([[-1], np.arange(len(tokens)) - np.repeat(self.starts, self.sizes)])
        self.words = mix(vocab) | np.uint64(1)
        word = self.words[self.line]
        self.runs, self.seen = [word], []
        for k in range(1, DEPTH + 1):
            longer = mix(_before(self.runs[-1]) * np.uint64(31) + word) & ~np.uint64(1)
            self.runs.append(np.where(place >= k - 1, longer, 0))

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Keys and training uses of all words and pairs."""
        uses = np.bincount(self.line, self.trained, len(self.words))
        return np.concatenate([self.words, self.runs[1]]), np.concatenate([uses, self.trained])[None]

    def longer(self) -> tuple[np.ndarray, np.ndarray]:
        """Keys and training uses of the longer runs that can matter, as no run is more frequent than a pair in it."""
        often, matters, keys = self.seen[1] >= LEAST_USES, self.seen[1] >= LEAST_NEXT, []
        for run in self.runs[2:]:
            often = _before(often)
            matters = matters & often
            keys.append(np.where(matters, run, 0))
        return np.concatenate(keys), np.tile(self.trained, len(keys))[None]

    def contexts(self, divisor: float) -> tuple[np.ndarray, np.ndarray]:
        """Keys of the contexts before each token, their divergence, and their uses with rare next words.

        Divergence is a sum over a context's uses, of which none is negative.
        """
        keys, gains, rare = [], [], []
        shares = (self.seen[0] + 0.1) / divisor
        for depth in range(1, DEPTH + 1):
            uses, n = _before(self.seen[depth - 1]), self.seen[depth]
            tested = (uses >= LEAST_USES) & (self.runs[depth] != 0)
            listed = tested & (n >= LEAST_NEXT)
            share = np.where(listed, n / np.maximum(uses, 1), 1.0)
            ratio = np.where(listed, shares / share, 1.0)
            keys.append(np.where(tested, _before(self.runs[depth - 1]), 0))
            gains.append(STEPS * self.trained * (ratio - 1 - np.log(ratio)) / np.log(2))
            rare.append(self.trained & ~listed)
            shares = share
        return np.concatenate(keys), np.array([np.concatenate(gains), np.concatenate(rare)])

    def probabilities(self, root: np.ndarray, bits: np.ndarray, rare: np.ndarray) -> np.ndarray:
        """Every token's probability after its longest retained context; ``root`` has those without context."""
        p, alive = root.copy(), np.ones(len(root), bool)
        for depth, (gain, unlisted) in enumerate(zip(np.split(bits, DEPTH), np.split(rare, DEPTH)), 1):
            alive &= gain >= STEPS * LEAST_BITS
            uses, n = _before(self.seen[depth - 1]), self.seen[depth]
            longer = (np.where(n >= LEAST_NEXT, n, 0) + (unlisted + BACK_OFF) * p) / (uses + BACK_OFF)
            p = np.where(alive, longer, p)
        return p


def _ask(chunk: Chunk, asked: tuple[np.ndarray, np.ndarray], buckets: int) -> pa.RecordBatch:
    """The chunk's distinct keys and their uses, dealt to ranges of hashes, each a bucket."""
    keys, uses = asked
    some = keys != 0
    keys, place = np.unique(keys[some], return_inverse=True)
    uses = np.array([np.rint(np.bincount(place, u[some], len(keys))) for u in uses])
    edges = np.array([(k << 64) // buckets for k in range(1, buckets)], np.uint64)
    cut = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
    dealt = [k for k in range(buckets) if cut[k] < cut[k + 1]]
    return pa.RecordBatch.from_arrays([
        pa.array(dealt, pa.int32()), pa.array([chunk.name] * len(dealt), pa.int64()),
        pa.array([_gaps(keys[cut[k]:cut[k + 1]]) for k in dealt], pa.binary()),
        pa.array([_pack(uses[:, cut[k]:cut[k + 1]].ravel(), np.int64) for k in dealt], pa.binary())],
        names=["bucket", "chunk", "keys", "uses"])


def _add_up(table: pa.Table) -> pa.Table:
    """Add up the uses of one range of hashes and return them to every chunk, in its own order.

    A last row without chunk has the number of distinct words in training texts.
    """
    parts = [_sorted(x.as_py()) for x in table.column("keys")]
    uses = np.concatenate([_unpack(x.as_py(), np.int64).reshape(-1, len(p)) for x, p in zip(table.column("uses"), parts)], axis=1)
    keys, place = np.unique(np.concatenate(parts), return_inverse=True)
    totals = np.array([np.bincount(place, u, len(keys)) for u in uses]).astype(np.int64)
    ends = np.cumsum([len(p) for p in parts])
    back = [_pack(totals[:, place[end - len(p):end]].ravel(), np.int64) for p, end in zip(parts, ends)]
    n = len(parts)
    return pa.table({
        "chunk": pa.array([*table.column("chunk").to_pylist(), None], pa.int64()),
        "bucket": pa.array([table.column("bucket")[0].as_py()] * (n + 1), pa.int32()),
        "totals": pa.array([*back, None], pa.binary()),
        "kinds": pa.array([None] * n + [int(np.sum((keys & np.uint64(1) == 1) & (totals[0] > 0)))], pa.int64())})


def _told(answers: pa.Table, step: int, keys: np.ndarray, rows: int = 1) -> np.ndarray:
    """The totals of ``keys`` that a step's buckets returned, in ``rows`` rows; 0 where nothing was asked."""
    out, some = np.zeros((rows, len(keys)), np.int64), keys != 0
    mine = sorted((b, t) for s, b, t in zip(*(answers.column(c).to_pylist() for c in ("step", "bucket", "totals"))) if s == step)
    if mine:
        totals = np.concatenate([_unpack(t, np.int64).reshape(rows, -1) for _, t in mine], axis=1)
        out[:, some] = totals[:, np.unique(keys[some], return_inverse=True)[1]]
    return out


def _informed(left: pa.Table, answers: pa.Table, steps: int) -> Chunk:
    """The chunk with the totals that the first ``steps`` steps returned."""
    chunk = Chunk(left.combine_chunks().to_batches()[0])
    told = _told(answers, 1, chunk.pairs()[0])[0]
    chunk.seen = [told[:len(chunk.words)][chunk.line], told[len(chunk.words):]]
    if steps > 1:
        chunk.seen += np.split(_told(answers, 2, chunk.longer()[0])[0], DEPTH - 1)
    return chunk


def score_texts(documents: DataFrame) -> DataFrame:
    """Score every whole text with a tree learned from nine tenths of the documents.

    Words are lower-cased (A to Z), and an end token follows the last. Held out are the documents whose CRC-32 of the
    id as text is divisible by 10. Returns doc_id, held_out, n_tokens, n_known (tokens that occur in training),
    train_tokens, base_score (log10 probability by word counts, with 0.1 added to each) and score (by the tree).

    A null or empty text is an end token. Repeated rows are each counted and scored; other columns are ignored. All words
    of all training texts are counted, and so is every context that can pass the divergence test, whatever the input's
    size. A frequent word or run costs one entry for each chunk.
    """
    spark = documents.sparkSession
    space = Workspace(spark, "suffix-tree")
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), held.alias("held"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chunks = space.dealt(texts.mapInArrow(_chunks, CHUNKS), "chunk", parts)
    size = F.aggregate(F.zip_with("sizes", "held", lambda n, h: F.when(h, 0).otherwise(n)), F.lit(0).cast("long"), lambda a, n: a + n)
    tokens = chunks.agg(F.sum(size)).first()[0] or 0
    buckets = max(parts, tokens // BUCKET_TOKENS)
    answers: list[DataFrame] = []

    def join(run: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        told = reduce(DataFrame.union, [a.where("chunk is not null").select("chunk", F.lit(i).alias("step"), "bucket", "totals")
                                        for i, a in enumerate(answers, 1)])
        return chunks.groupBy("chunk").cogroup(told.groupBy("chunk")).applyInArrow(run, schema)

    def answer(asked: DataFrame) -> None:
        answers.append(space.table(asked.groupBy("bucket").applyInArrow(_add_up, TOTALS)))

    def free() -> None:
        """Spark deletes the shuffle files of finished steps once the driver has collected their garbage.

        The first collection releases what holds them, the second finds them unused.
        """
        for _ in range(2):
            gc.collect()
            spark.sparkContext._jvm.System.gc()
            time.sleep(0.3)

    def ask_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                chunk = Chunk(batch.slice(i, 1))
                yield _ask(chunk, chunk.pairs(), buckets)

    def ask_longer(left: pa.Table, right: pa.Table) -> pa.Table:
        chunk = _informed(left, right, 1)
        return pa.Table.from_batches([_ask(chunk, chunk.longer(), buckets)])

    answer(chunks.mapInArrow(ask_pairs, ASKED))
    free()
    divisor = tokens + 0.1 * ((answers[0].agg(F.sum("kinds")).first()[0] or 0) + 1)

    def ask_contexts(left: pa.Table, right: pa.Table) -> pa.Table:
        chunk = _informed(left, right, 2)
        return pa.Table.from_batches([_ask(chunk, chunk.contexts(divisor), buckets)])

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        chunk = _informed(left, right, 2)
        root = (chunk.seen[0] + 0.1) / divisor
        tree = chunk.probabilities(root, *_told(right, 3, chunk.contexts(divisor)[0], 2))
        per_text = lambda x: np.add.reduceat(x[1:], chunk.starts)
        return pa.table({
            "doc_id": chunk.docs, "held_out": chunk.held, "n_tokens": chunk.sizes,
            "n_known": per_text((chunk.seen[0] > 0).astype(np.int64)), "train_tokens": np.full(len(chunk.sizes), tokens, np.int64),
            "base_score": per_text(np.log10(root)), "score": per_text(np.log10(tree))})

    for ask in (ask_longer, ask_contexts):
        answer(join(ask, ASKED))
        free()
    return join(score, SCORES)
