"""Benchmark passages in training documents, found by winnowing.

A passage is any ``LENGTH`` consecutive words of a benchmark item, or the whole of a shorter item. Of the n-grams in each
such stretch of words, on either side, the one with the smallest hash is kept as a fingerprint. Equal stretches keep equal
fingerprints, so every shared passage shares one, though only about two of seven n-grams are kept.

Training and benchmark fingerprints are joined, and each hit is extended to the whole passages around it, which are joined
in turn. A bitmap of the benchmark's fingerprints, of fixed size, spares the join the documents' other ones. If it fills
up, more of them get through and the join drops them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewatch.llm.storage import Workspace
from tidewatch.llm.words import Words, mix, slices, text_bytes

LENGTH = 10
GRAM = 5
#: Bits of the fingerprints' bitmap: 2 MB.
BITS = 1 << 24

_FACTORS = mix(np.arange(1, LENGTH + 1, dtype=np.uint64)) | np.uint64(1)
#: Letters and digits as they are, A to Z in lower case; every other ASCII character separates words.
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[[b for b in range(128) if not chr(b).isalnum()]] = ord(" ")
_LETTERS[65:91] = np.arange(97, 123)


def plain_words(column: pa.Array) -> Words:
    """The words of every text: runs of letters and digits, without case."""
    data, off = text_bytes(column)
    return Words(pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(off), pa.py_buffer(_LETTERS[data])))


def _grams(hashes: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the ``size`` words from each place on."""
    out = np.full(len(places), size, np.uint64)
    for k in range(size):
        out += hashes[places + k] * _FACTORS[k]
    return mix(out)


def fingerprints(words: Words, length: int, bitmap: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """The kept n-grams of all stretches of ``length`` words that lie in one text.

    Returns the fingerprint, hash and first word of every stretch. A ``bitmap`` leaves out stretches whose fingerprint it
    does not hold. Of equal hashes in a stretch the last one counts.
    """
    gram, row = min(GRAM, length), words.row_of_words()
    n = len(row) - length + 1
    start = np.flatnonzero(row[:max(n, 0)] == row[length - 1:]) if n > 0 else np.zeros(0, np.int64)
    least = np.zeros(len(start), np.uint64)
    if len(start):
        grams = _grams(words.hashes, np.arange(len(row) - gram + 1), gram)
        least = np.lib.stride_tricks.sliding_window_view(grams, length - gram + 1).min(axis=1)[start]
    if bitmap is not None:
        slot = least & np.uint64(BITS - 1)
        there = bitmap[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8) & 1
        start, least = start[there > 0], least[there > 0]
    return least, _grams(words.hashes, start, length), start


def _scan(texts: DataFrame, id_type: str, lengths: list[int] | None = None, bits=None) -> DataFrame:
    """Number of words and array of passages (fingerprint, passage, start, length) of every text.

    Without ``lengths``, each text's passages have ``LENGTH`` words, or all of them if it has fewer.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = None if bits is None else np.frombuffer(bits.value, np.uint8)
        for batch in slices(batches):
            words = plain_words(batch.column("text"))
            parts = []
            for length in lengths or range(1, LENGTH + 1):
                least, passage, start = fingerprints(words, length, bitmap)
                row = np.searchsorted(words.first, start, "right") - 1
                if not lengths and length < LENGTH:
                    whole = words.counts()[row] == length
                    least, passage, start, row = least[whole], passage[whole], start[whole], row[whole]
                parts.append((row, least.view(np.int64), passage.view(np.int64), start - words.first[row], np.full(len(row), length)))
            row, *columns = map(np.concatenate, zip(*parts))
            order = np.argsort(row, kind="stable")
            bounds = np.searchsorted(row[order], np.arange(words.rows + 1))
            items = pa.StructArray.from_arrays([pa.array(c[order]) for c in columns], ["fingerprint", "passage", "start", "length"])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(words.counts()), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), items)],
                                             names=["id", "n_words", "passages"])

    passages = "array<struct<fingerprint:long,passage:long,start:long,length:long>>"
    return texts.mapInArrow(run, f"id {id_type}, n_words long, passages {passages}")


def _bitmap(items: DataFrame) -> bytes:
    """The items' fingerprints as ``BITS`` bits, put together by Spark in words of 32."""
    slot = F.col("fingerprint").bitwiseAND(BITS - 1)
    words = (items.select((F.shiftright(slot, 5)).alias("at"), F.expr("shiftleft(1L, cast(fingerprint & 31 as int))").alias("bit"))
             .groupBy("at").agg(F.bit_or("bit").alias("bits")).toPandas())
    out = np.zeros(BITS // 32, "<u4")
    out[words["at"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return out.tobytes()


def find_passages(spark: SparkSession, documents: DataFrame, items: DataFrame) -> DataFrame:
    """Find every passage of the benchmark ``items`` (item_id, text) in every whole text of ``documents`` (doc_id, text).

    Returns per row doc_id, ``n_words``, ``n_hit``, the words that lie in any passage, and ``items``, the sorted ids of the
    items that these passages come from, as strings. Null and empty texts have no words. Items with a null id, and other
    columns, are ignored. Repeated documents are each searched, and repeated items count once. If either table is empty,
    nothing is hit.
    """
    space = Workspace(spark, "passages")
    tests = space.table(_scan(items.where("item_id is not null").select(F.col("item_id").cast("string").alias("id"), F.col("text").cast("string")), "string")
                        .select("id", F.inline("passages")))
    lengths = sorted(r[0] for r in tests.select("length").distinct().collect())  # ten at most
    texts = documents.select(F.struct(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long")).alias("id"), F.col("text").cast("string"))
    found = space.table(_scan(texts, "struct<row:long,doc_id:long>", lengths or [LENGTH], spark.sparkContext.broadcast(_bitmap(tests)))
                        .select("id.*", "n_words", "passages"))
    hits = (found.select("row", F.inline("passages")).join(tests.select("fingerprint").distinct(), "fingerprint", "left_semi"))
    # passages that stand in the same items share one list of them, named by its smallest passage
    lists = tests.groupBy("passage").agg(F.array_sort(F.collect_set("id")).alias("items"))
    names = lists.groupBy("items").agg(F.min("passage").alias("list"))
    named = lists.join(names, "items").select("passage", "list")
    hits = space.table(hits.join(named, "passage").select("row", "start", (F.col("start") + F.col("length")).alias("end"), "list"))
    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest("start", F.max("end").over(before))
    spans = hits.select("row", F.greatest(F.lit(0), F.col("end") - covered).alias("new"), "list")
    hit = space.table(spans.groupBy("row").agg(F.sum("new").alias("n_hit"), F.array_sort(F.collect_set("list")).alias("lists")))
    # documents with the same lists share one result
    kinds = hit.select("lists").distinct()
    ids = (kinds.select("lists", F.explode("lists").alias("list")).join(names, "list").select("lists", F.explode("items").alias("id"))
           .groupBy("lists").agg(F.array_sort(F.collect_set("id")).alias("items")))
    return (found.select("row", "doc_id", "n_words").join(hit.join(ids, "lists"), "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")))
