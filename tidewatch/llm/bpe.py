"""BPE encoding and decoding by forced boundaries.

A pair of bytes that stands inside no token of the vocabulary can never be merged across, so a text may be cut there.
Of these certain cuts, the encoder uses those between a visible character and white space, where the vocabulary's
split pattern starts a new piece as well. The fragments are encoded on their own and their ids are joined. No cut
changes the result, and a text of any length is encoded in short steps.
"""

from __future__ import annotations

import hashlib
import json
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.words import slices, text_bytes

#: The split pattern of byte-level vocabularies of this kind.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Fragments end at the first certain cut after so many bytes.
FRAGMENT_BYTES = 4096
#: White space from this many characters on is encoded apart.
LONG_SPACE = 10_000
#: What the split pattern takes for white space.
_LONG_SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_SPACE)


def _letter_bytes() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable ones themselves, others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class ForcedBoundaryCodec:
    """Encoder and decoder of a byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        letters = _letter_bytes()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ordinary = {t: i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        self.marks = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        tokens = {i: bytes(letters[c] for c in t) for t, i in ordinary.items()}
        self.token_bytes = [tokens.get(i, b"") for i in range(max([*tokens, *self.special.values()]) + 1)]
        for text, i in self.special.items():
            self.token_bytes[i] = text.encode()
        self.forced = np.ones(1 << 16, bool)
        for token in tokens.values():
            pairs = np.frombuffer(token, np.uint8).astype(np.uint16)
            self.forced[pairs[:-1] << 8 | pairs[1:]] = False
        self.space = np.zeros(256, bool)
        self.space[[9, 10, 11, 12, 13, 32]] = True
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=PATTERN, special_tokens={},
                                          mergeable_ranks={b: i for i, b in tokens.items()})

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Places before which the bytes can be cut.

        White space outside ASCII is written with three bytes, or two that start with 0xC2, so the character before a
        cut must be ASCII or start with a byte from 0xC3 to 0xDF.
        """
        if len(data) < 2:
            return np.zeros(0, np.int64)
        left, right = data[:-1], data[1:]
        lead = np.concatenate([np.zeros(1, np.uint8), data[:-2]])
        visible = np.where(left < 0x80, ~self.space[left] & (left > 32), (lead >= 0xC3) & (lead <= 0xDF))
        return np.flatnonzero(self.space[right] & visible & self.forced[left.astype(np.uint16) << 8 | right]) + 1

    def encode(self, column: pa.Array) -> list[bytes]:
        """The ids of every text as little-endian unsigned 32-bit integers; a null text has none."""
        data, off = text_bytes(column)
        cuts = self.cuts(data)
        steps = cuts // FRAGMENT_BYTES
        far = cuts[1:][steps[1:] != steps[:-1]]
        edges = np.unique(np.concatenate([far, off]))
        raw = data.tobytes()
        parts = [self._encode_fragment(raw[i:j].decode("utf-8", "replace"))
                 for i, j in zip(edges[:-1].tolist(), edges[1:].tolist())]
        first = np.searchsorted(edges, off).tolist()
        out = [b"".join(parts[i:j]) for i, j in zip(first[:-1], first[1:])]
        marks = [mark.encode() for mark in self.special if mark.encode() in raw]
        if marks:
            for row in range(len(out)):
                text = raw[off[row]:off[row + 1]]
                if any(mark in text for mark in marks):
                    out[row] = self._encode_marked(text.decode("utf-8", "replace"))
        return out

    def _encode_fragment(self, text: str) -> bytes:
        """Encode a fragment, taking very long white space out first, as the split pattern cannot match it.

        The pattern makes one piece of white space, but for its last character if more text follows. Such a piece is cut at
        its own forced boundaries.
        """
        if len(text) < LONG_SPACE:
            return array("I", self.encoding.encode_ordinary(text)).tobytes()
        ids, at = array("I"), 0
        for run in _LONG_SPACES.finditer(text):
            ids.extend(self.encoding.encode_ordinary(text[at:run.start()]))
            at = run.end() - (run.end() < len(text))
            piece = text[run.start():at].encode()
            pairs = np.frombuffer(piece, np.uint8).astype(np.uint16)
            cuts = [0, *(np.flatnonzero(self.forced[pairs[:-1] << 8 | pairs[1:]]) + 1).tolist(), len(piece)]
            for i, j in zip(cuts[:-1], cuts[1:]):
                ids.extend(self.encoding._encode_single_piece(piece[i:j]))
        ids.extend(self.encoding.encode_ordinary(text[at:]))
        return ids.tobytes()

    def _encode_marked(self, text: str) -> bytes:
        """Encode a text that spells out special tokens, which stand for themselves wherever they occur."""
        parts = self.marks.split(text)  # every second part is a mark
        ids = self.encode(pa.array(parts[::2], pa.string()))
        marks = [np.uint32(self.special[mark]).tobytes() for mark in parts[1::2]]
        return b"".join(x for pair in zip(ids, [*marks, b""]) for x in pair)

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids, special tokens included."""
        tokens = self.token_bytes
        return b"".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _codec(name: str) -> ForcedBoundaryCodec:
    return ForcedBoundaryCodec(Path(SparkFiles.get(name)).read_text(encoding="utf-8"))


def ship_vocabulary(spark: SparkSession, path: str) -> str:
    """Send the vocabulary file to all executors, present and future, and return its name there."""
    spark.sparkContext.addFile(path)
    return Path(path).name


def encode_documents(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns doc_id, n_tokens, ids (binary, little-endian unsigned 32-bit integers) and decoded. A null text counts as
    empty and has no tokens. Special tokens that a text spells out become their ids. Repeated rows are each encoded;
    other columns are ignored.
    """
    name = ship_vocabulary(documents.sparkSession, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name)
        for batch in slices(batches):
            ids = codec.encode(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                 pa.array([codec.decode(x) for x in ids], pa.string())], names=["doc_id", "n_tokens", "ids", "decoded"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded string")


def document_digests(documents: DataFrame, vocabulary: str) -> DataFrame:
    """SHA-256 of every text's ids and of its decoded form, to compare encoders without moving their output."""
    name = ship_vocabulary(documents.sparkSession, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name)
        sha = lambda x: hashlib.sha256(x).hexdigest()
        for batch in slices(batches):
            ids = codec.encode(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(list(map(sha, ids))),
                 pa.array([sha(codec.decode(x).encode()) for x in ids])],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_pieces(documents: DataFrame, vocabulary: str, most: int, end_id: int) -> DataFrame:
    """Cut every document's ids, with ``end_id`` after them, into pieces of at most ``most`` tokens.

    Only longer documents are cut, into pieces of exactly ``most`` tokens, save the first. Returns doc_id, piece (from
    0), start, length and ids_crc32.
    """
    name = ship_vocabulary(documents.sparkSession, vocabulary)
    end = np.uint32(end_id).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name)
        for batch in slices(batches):
            rows = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), codec.encode(batch.column("text"))):
                ids += end
                n = len(ids) // 4
                bounds = [0, *range((n - 1) % most + 1, n + 1, most)]
                rows += [(doc, k, i, j - i, zlib.crc32(ids[4 * i:4 * j])) for k, (i, j) in enumerate(zip(bounds, bounds[1:]))]
            columns = zip(*rows)
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")
