"""N-gram Jaccard join: banded MinHash signatures propose groups of texts, and exact set comparison decides."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.components import connected_components
from tidewatch.llm.storage import Workspace
from tidewatch.llm.words import Words, mix, slices

TREES = 32
DEEPEST = 16
#: Groups are compared in blocks of at most so many texts and word windows.
BLOCK_ROWS = 1024
BLOCK_WINDOWS = 2_000_000


def matched_depth(threshold: float, recall: float, trees: int = TREES) -> int:
    """How many leading signature values two texts have to share in one of the trees.

    Starts with the whole signature and shortens the prefix until a pair at ``threshold`` is found with a probability
    of at least ``recall``.
    """
    depth = DEEPEST
    while depth > 1 and 1 - (1 - threshold**depth) ** trees < recall:
        depth -= 1
    return depth


def window_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 5-word windows of every row, sorted, and their bounds. Shorter texts are one window."""
    keys, place = words.windows()
    row = words.row_of_words()
    at = row[place] if len(place) else place
    n = words.counts()
    short = np.flatnonzero((n > 0) & (n < 5))
    if len(short):
        sums = np.zeros(len(short), np.uint64)
        for k in range(4):
            some = n[short] > k
            sums[some] = mix(sums[some] * np.uint64(31) + words.hashes[words.first[short[some]] + k])
        keys, at = np.concatenate([keys, sums]), np.concatenate([at, short])
    order = np.lexsort((keys, at))
    keys, at = keys[order], at[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (at[1:] != at[:-1])
    return keys[fresh], np.searchsorted(at[fresh], np.arange(words.rows + 1))


def _sign(depth: int):
    """A prefix key for each tree and row, and a 128-bit identity of the row's window set."""
    factor = np.random.default_rng(11).integers(1, 2**32, (TREES, depth), dtype=np.uint32) | np.uint32(1)
    shift = np.random.default_rng(12).integers(0, 2**32, (TREES, depth), dtype=np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys, bounds = window_sets(Words(batch.column("text")))
            size = np.diff(bounds)
            filled = np.flatnonzero(size)
            trees = np.zeros((len(batch), TREES), np.uint64)
            same = np.zeros((len(batch), 2), np.uint64)
            if len(filled):
                first, x = bounds[filled], (keys >> np.uint64(32)).astype(np.uint32)
                for t in range(TREES):
                    prefix = np.full(len(filled), t + 1, np.uint64)
                    for d in range(depth):
                        low = np.minimum.reduceat(x * factor[t, d] + shift[t, d], first)
                        prefix = mix(prefix * np.uint64(31) + low)
                    trees[filled, t] = prefix
                same[filled, 0] = np.add.reduceat(keys, first)
                same[filled, 1] = np.add.reduceat(mix(keys), first)
            some = size > 0
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(size), pa.array([x.tobytes() if s else None for x, s in zip(same, some)], pa.binary()),
                pa.ListArray.from_arrays(np.arange(0, TREES * len(batch) + 1, TREES, dtype=np.int32), pa.array(trees.ravel().view(np.int64)))],
                names=["doc_id", "windows", "same", "trees"])
    return run


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        keys, bounds = window_sets(Words(batch.column("text")))
        yield pa.RecordBatch.from_arrays([batch.column("rep"), pa.array(
            [keys[i:j].tobytes() for i, j in zip(bounds, bounds[1:])], pa.binary())], names=["rep", "keys"])


def similar_pairs(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of sets have a Jaccard similarity of at least ``threshold``, as a square table."""
    n = np.array([len(s) for s in sets], np.float64)
    row, keys = np.repeat(np.arange(len(sets)), n.astype(int)), np.concatenate(sets)
    _, column, uses = np.unique(keys, return_inverse=True, return_counts=True)
    shared = uses > 1
    column, row = (np.cumsum(shared) - 1)[column][shared[column]], row[shared[column]]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    width = 2048
    for lo in range(0, int(shared.sum()), width):
        i, j = np.searchsorted(column, [lo, lo + width])
        part = np.zeros((len(sets), width), np.float32)
        part[row[i:j], column[i:j] - lo] = 1
        both += part @ part.T
    return both >= threshold * (n[:, None] + n[None, :] - both) - 1e-6


def _verify(threshold: float):
    """Compare the texts of one block, or of two blocks, of a group; count each pair in the first tree it shares."""
    def run(table: pa.Table) -> pa.Table:
        reps = table.column("rep").to_numpy()
        order = np.argsort(reps)
        table, reps = table.take(pa.array(order)), reps[order]
        link = similar_pairs([np.frombuffer(x.as_py(), np.uint64) for x in table.column("keys")], threshold)
        np.fill_diagonal(link, False)
        lo, hi, tree = (table.column(c)[0].as_py() for c in ("lo", "hi", "tree"))
        if lo != hi:
            own = table.column("own").to_numpy()
            link &= own[:, None] != own[None, :]
        trees = np.array(table.column("trees").combine_chunks().flatten()).reshape(len(reps), TREES)
        for t in range(tree):
            link &= trees[:, t][:, None] != trees[:, t][None, :]
        weight = table.column("copies").to_numpy()
        links = link @ weight
        root = np.arange(len(reps))
        while True:
            near = np.minimum(root, np.where(link, root[None, :], len(reps)).min(1, initial=len(reps)))
            near = near[near]
            if (near == root).all():
                break
            root = near
        some = links > 0
        return pa.table({"rep": reps[some], "links": links[some].astype(np.int64), "root": reps[root[some]]})
    return run


def near_duplicates(documents: DataFrame, threshold: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """Join documents whose sets of 5-word windows have a Jaccard similarity of at least ``threshold``.

    Returns one row per document: doc_id, class_id (the smallest doc_id among all that links connect) and n_links (how
    many other documents it is linked to, copies included). A text of one to four words is one window. Null texts and
    texts without words are similar to nothing. Repeated rows are copies; an empty table gives no rows. Other columns are ignored.

    Texts with the same windows are first merged into one that carries their number. Texts that share a signature
    prefix in one of the trees form a group; groups with the same members are compared once. Large groups are compared
    in blocks of bounded size, which return sums and a spanning set of links, never the pairs.
    """
    spark = documents.sparkSession
    space = Workspace(spark, "near-duplicates")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = space.table(texts.mapInArrow(_sign(matched_depth(threshold, recall)),
                                          "doc_id long, windows long, same binary, trees array<long>"))
    unique = space.table(signed.where("same is not null").groupBy("same").agg(
        F.min("doc_id").alias("rep"), F.count("*").alias("copies"), F.max("windows").alias("windows"),
        F.any_value("trees").alias("trees")))
    spots = unique.select("rep", "windows", F.posexplode("trees").alias("tree", "prefix"))
    groups = (spots.groupBy("prefix", "tree").agg(
        F.count("*").alias("n"), F.sum("windows").alias("total"), F.bit_xor(F.xxhash64("rep")).alias("m1"),
        F.bit_xor(F.xxhash64("rep", F.lit(1))).alias("m2")).where("n > 1")
        .groupBy("n", "m1", "m2").agg(F.min(F.struct("tree", "prefix", "total")).alias("g"))
        .select("g.prefix", "g.tree", F.greatest(F.ceil(F.col("n") / BLOCK_ROWS), F.ceil(F.col("g.total") / BLOCK_WINDOWS)).alias("blocks")))
    groups = space.table(groups)
    members = space.table(spots.drop("windows").join(groups, ["prefix", "tree"]))
    wanted = space.table(members.select("rep").distinct())
    sets = space.table(texts.join(wanted, texts["doc_id"] == wanted["rep"]).select("rep", "text").mapInArrow(_windows, "rep long, keys binary"))
    sets = sets.dropDuplicates(["rep"]).join(unique.select("rep", "copies", "trees"), "rep")
    own = F.pmod(F.xxhash64("rep", F.lit(2)), F.col("blocks"))
    compared = (members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                .withColumn("lo", F.least("own", "other")).withColumn("hi", F.greatest("own", "other"))
                .drop("other", "blocks").join(sets, "rep")
                .groupBy("prefix", "tree", "lo", "hi").applyInArrow(_verify(threshold), "rep long, links long, root long"))
    found = space.table(compared)
    classes = connected_components(space, found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    named = space.table(unique.join(classes.withColumnRenamed("node", "rep"), "rep", "left").join(links, "rep", "left").select(
        "same", F.coalesce("component", "rep").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    return signed.select("doc_id", "same").join(named, "same", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
