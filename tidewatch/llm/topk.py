"""Exact top-k inner products: vectors in order of length, rotated partial sums, Cauchy-Schwarz residual bounds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.storage import Workspace

BLOCK = 4096
BLOCKS = "block long, longest double, ids binary, vectors binary, width int"
#: A strip of vectors that one task compares with many queries holds at most so many bytes.
STRIP_BYTES = 64_000_000
#: A task compares a strip with about so many blocks of queries.
LANE_BLOCKS = 64
#: Integer products up to this size are exact in double precision.
EXACT = 2.0**52


def whole_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Each vector's components as floor(scale * x). Null vectors and ones with null or non-finite parts are left out.

    Of rows with the same id, the one with the largest vector stays.
    """
    x = F.col("embedding")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = embeddings.where(F.col("vec_id").isNotNull() & x.isNotNull() & ~F.coalesce(bad, F.lit(False)))
    parts = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double"))
    return rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.max(parts).alias("parts"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.repeat(np.arange(len(column)), lengths), np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = column.flatten().to_numpy()
    return out


def _gram(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            m = _matrix(batch.column("parts"), width)
            total += m.T @ m
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], names=["cell", "value"])
    return run


def _pack(width: int):
    """Gather a partition's vectors into blocks, longest vectors first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), BLOCK):
                part = batch.slice(lo, BLOCK)
                m = _matrix(part.column("parts"), width)
                ids = part.column("vec_id").to_numpy()
                yield pa.RecordBatch.from_arrays([
                    pa.array([int(part.column("place")[0].as_py())]), pa.array([float(np.sqrt((m * m).sum(1).max()))]),
                    pa.array([ids.tobytes()]), pa.array([m.tobytes()]), pa.array([width], pa.int32())],
                    names=["block", "longest", "ids", "vectors", "width"])
    return run


def exact_scores(queries: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Integer inner products, saturated at the range of a 64-bit integer."""
    if np.abs(queries).max(initial=0) * np.abs(others).max(initial=0) * queries.shape[1] < EXACT:
        return (queries @ others.T).astype(np.int64)
    whole = lambda m: np.array([[int(v) for v in row] for row in m], object).reshape(m.shape)
    return np.clip(whole(queries) @ whole(others).T, -2**63, 2**63 - 1).astype(np.int64)


def _best(at: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each query position, ties to the smaller id."""
    order = np.lexsort((ids, ~scores, at))
    at, ids, scores = at[order], ids[order], scores[order]
    first = np.arange(len(at)) - np.searchsorted(at, at) < k
    return at[first], ids[first], scores[first]


def _worst(at: np.ndarray, scores: np.ndarray, k: int, least: np.ndarray) -> np.ndarray:
    """Each query's ``k``-th best score so far, or ``least`` where it has fewer than ``k``."""
    worst = np.full(len(least), np.inf)
    np.minimum.at(worst, at, scores.astype(float))
    return np.where(np.bincount(at, minlength=len(least)) >= k, worst, least)


def best_of_block(q_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, others: np.ndarray, k: int,
                  least: np.ndarray, rotation: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's best ``k`` of a block with a score of at least ``least``: query positions, ids and scores.

    Both sides are rotated so that the leading third of the components carries most of their length. Its partial sum
    plus the product of the residual lengths bounds the score, and only pairs whose bound reaches ``least`` are summed
    in full.
    """
    head = max(1, queries.shape[1] // 3)
    q, c = queries @ rotation, others @ rotation
    rest = lambda m: np.sqrt(np.square(m[:, head:]).sum(1))
    size = np.sqrt(np.square(q).sum(1))[:, None] * np.sqrt(np.square(c).sum(1))[None, :]
    bound = q[:, :head] @ c[:, :head].T + rest(q)[:, None] * rest(c)[None, :] + 1e-9 * size + 1e-6
    may = bound >= least[:, None]
    rows, columns = np.flatnonzero(may.any(1)), np.flatnonzero(may.any(0))
    if not len(rows) or not len(columns):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    scores = exact_scores(queries[rows], others[columns])
    ok = may[np.ix_(rows, columns)] & (q_ids[rows][:, None] != ids[columns][None, :]) & (scores >= least[rows][:, None])
    r, c = np.nonzero(ok)
    return _best(rows[r], ids[columns[c]], scores[r, c], k)


def _read(row: dict, ids: str, vectors: str, width: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(row[ids], np.int64), np.frombuffer(row[vectors]).reshape(-1, width)


def top_inner_products(embeddings: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, exactly.

    ``is_query`` is a condition on vec_id. Returns query_id, rank (from 1), vec_id and score, ties to the smaller
    vec_id; a query with fewer other vectors gets all of them. Components are whole numbers, floor(scale * x), so sums
    are exact. Shorter vectors count as padded with zeros. Null and non-finite vectors take no part, as query or result.

    All vectors are sorted by length into blocks. The block of the longest ones gives every query a first bound. Neighbouring
    blocks form a strip, which meets only the blocks of queries for which its longest vector can still reach that bound. A
    task holds one strip and reads the queries past it, so vectors are moved once for many blocks of queries.
    """
    spark = embeddings.sparkSession
    space = Workspace(spark, "top-products")
    vectors = space.table(whole_vectors(embeddings, scale))
    width = max(vectors.agg(F.max(F.size("parts"))).first()[0] or 0, 1)
    cells = vectors.mapInArrow(_gram(width), "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    gram = np.zeros(width * width)
    for row in cells.collect():
        gram[row["cell"]] = row["value"]
    gram = gram.reshape(width, width)
    rotation = np.linalg.eigh(gram)[1][:, ::-1].copy() if np.isfinite(gram).all() else np.eye(width)

    length = F.aggregate("parts", F.lit(0.0), lambda a, v: a + v * v)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = lambda df: (df.withColumn("length", length).repartitionByRange(parts, F.desc("length"), "vec_id")
                          .sortWithinPartitions(F.desc("length"), "vec_id")
                          .withColumn("place", F.monotonically_increasing_id()))
    blocks = space.table(ordered(vectors).mapInArrow(_pack(width), BLOCKS))
    asked = space.table(ordered(vectors.where(is_query)).mapInArrow(_pack(width), BLOCKS)
                        .select(F.col("block").alias("asked"), F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors")))
    longest = blocks.orderBy(F.desc("longest"), "block").limit(1)

    def first_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                (q_ids, q), (ids, c) = _read(row, "q_ids", "q_vectors", width), _read(row, "ids", "vectors", width)
                least = np.full(len(q_ids), -np.inf)
                at, _, scores = best_of_block(q_ids, q, ids, c, k, least, rotation)
                least = _worst(at, scores, k, least)
                norm = np.sqrt(np.square(q).sum(1))
                reach = np.where(norm > 0, least / np.maximum(norm, 1e-300), np.where(least <= 0, -np.inf, np.inf))
                yield pa.RecordBatch.from_arrays([pa.array([row["asked"]]), pa.array([least.tobytes()]),
                                                  pa.array([float(reach.min(initial=np.inf))])], names=["asked", "least", "reach"])

    bounds = space.table(asked.withColumn("one", F.lit(1)).join(F.broadcast(longest.withColumn("one", F.lit(1))), "one")
                         .mapInArrow(first_bounds, "asked long, least binary, reach double"))
    lanes = max(1, -(-bounds.count() // LANE_BLOCKS))
    rows = max(BLOCK, STRIP_BYTES // (8 * width))
    # A block's number holds its range of lengths above 33 bits and its first vector's place in the range below them.
    strip = F.col("block") - F.expr(f"block % {2**33} % {rows}")
    strips = blocks.select(strip.alias("strip"), "longest").groupBy("strip").agg(F.max("longest").alias("longest"))
    heads = bounds.select("asked", "reach", F.pmod(F.hash("asked"), F.lit(lanes)).alias("lane"))
    # One small row per block of queries meets one per strip.
    met = strips.join(F.broadcast(heads), F.col("longest") * (1 + 1e-9) >= F.col("reach")).select("strip", "lane", "asked")
    none = F.lit(None).cast("binary").alias("least")
    work = (blocks.withColumn("strip", strip).join(met.select("strip", "lane").distinct(), "strip")
            .select("strip", "lane", "block", "ids", "vectors", none)
            .union(met.join(asked, "asked").join(bounds.select("asked", "least"), "asked")
                   .select("strip", "lane", "asked", "q_ids", "q_vectors", "least")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held = None, []
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                if (row["strip"], row["lane"]) != place:
                    place, held = (row["strip"], row["lane"]), []
                ids, vectors = _read(row, "ids", "vectors", width)
                if row["least"] is None:
                    held.append((ids, vectors))
                    continue
                least, best = np.frombuffer(row["least"]), (np.zeros(0, np.int64),) * 3
                for others, parts_of_others in held:
                    more = best_of_block(ids, vectors, others, parts_of_others, k, least, rotation)
                    best = _best(*map(np.concatenate, zip(best, more)), k)
                    least = _worst(best[0], best[2], k, least)
                yield pa.RecordBatch.from_arrays([pa.array(ids[best[0]]), pa.array(best[1]), pa.array(best[2])],
                                                 names=["query_id", "vec_id", "score"])

    found = (work.repartition(parts, "strip", "lane").sortWithinPartitions("strip", "lane", F.col("least").isNotNull(), "block")
             .mapInArrow(compare, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
