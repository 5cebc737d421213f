"""A Merkle tree over a table, which proves for every row that it is still what the manifest recorded.

Each row's digest is a leaf. The leaves of a source, in order of id, form a tree of three children per node, and the
roots of the sources form one more tree, whose root stands for the whole table. With the digests beside its path (the
siblings), a row is checked against that one root, without any other row.

Leaves get their place in their source from one sorted table, however large the source is. A tree is then computed in
blocks of ``BLOCK`` neighbouring nodes, ordered by a window: at each of the ``LEVELS`` levels in a block, ``lag`` and
``lead`` columns at fixed offsets, masked by the slot in the run of three and by the run's length, supply a node's
siblings, and the row of a run's first child hashes the parent. What the blocks leave over is the next, far smaller table
of nodes. No task sees more than a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewatch.llm.storage import Workspace

FANOUT = 3
LEVELS = 6
BLOCK = FANOUT**LEVELS

_STEPS = "array<struct<before:string,after:string>>"


def _digest(*parts) -> Column:
    return F.sha2(F.concat(*parts), 256)


def _field(value: Column) -> Column:
    """A value with its length in front, so that no two rows give the same text; ``-`` if null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(doc_id, source, lang, n_chars, text) -> Column:
    """The SHA-256 of a document's columns."""
    return _digest(*map(_field, (doc_id, source, lang, n_chars, text)))


def _number(space: Workspace, nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``place`` in its ``tree``, from 0, and the tree's ``size``.

    The rows are sorted over all partitions and written with growing ids. A place is the distance to the first id of the
    tree in the partition, plus the tree's rows in earlier partitions, so a tree may span any number of them.
    """
    rows = space.table(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                       .withColumn("id", F.monotonically_increasing_id()))
    part = F.shiftright("id", 33).alias("part")
    parts = rows.groupBy("tree", part).agg(F.min("id").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    earlier = F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("tree", "part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"),
                         F.sum("n").over(whole).alias("size"))
    return rows.withColumn("part", part).join(parts, ["tree", "part"]).withColumn("place", F.col("id") + F.col("shift"))


def _climb(nodes: DataFrame, with_path: bool) -> DataFrame:
    """Compute ``LEVELS`` levels above the nodes, block by block.

    Adds ``block`` and ``top``, the digest above the block, on the block's first row. ``with_path`` adds ``path`` to every
    row: per level the digests ``before`` and ``after`` its ancestor in the run of three.
    """
    order = Window.partitionBy("tree", "block").orderBy("place")
    rows = nodes.withColumn("block", F.floor(F.col("place") / BLOCK)).withColumn("top", F.col("node"))
    for level in range(LEVELS):
        step = FANOUT**level
        index, count = F.floor(F.col("place") / step), F.ceil(F.col("size") / step)
        slot = index % FANOUT
        run = F.least(F.lit(FANOUT), count - index + slot)
        leads = F.col("place") % step == 0  # the row that stands for its ancestor at this level
        rows = rows.select("*", *[F.lag("top", k * step).over(order).alias(f"lag{k}") for k in (1, 2)],
                           *[F.lead("top", k * step).over(order).alias(f"lead{k}") for k in (1, 2)])
        mask = lambda column, there: F.when(there, F.col(column)).otherwise("")
        before = F.concat(mask("lag2", slot > 1), mask("lag1", slot > 0))
        after = F.concat(mask("lead1", slot + 1 < run), mask("lead2", slot + 2 < run))
        parent = F.when(count == 1, F.col("top")).when(slot == 0, _digest("top", after))
        steps = [F.when(leads & (count > 1), F.struct(before.alias("before"), after.alias("after"))).alias(f"step{level}")]
        rows = rows.select(*[c for c in rows.columns if c != "top" and c[:3] != "lag" and c[:4] != "lead"],
                           F.when(leads, parent).alias("top"), *steps * with_path)
    if not with_path:
        return rows
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    steps = [F.last(f"step{level}", ignorenulls=True).over(so_far) for level in range(LEVELS)]
    return rows.withColumn("path", F.filter(F.array(*steps), lambda x: x.isNotNull())).drop(*[f"step{k}" for k in range(LEVELS)])


def _above(space: Workspace, nodes: DataFrame) -> DataFrame:
    """For every block of every tree the ``path`` from the block to the tree's ``root``."""
    tops = space.table(_climb(nodes, False).where(F.col("place") % BLOCK == 0)
                       .select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"),
                               F.col("top").alias("node")))
    if tops.where("size > 1").isEmpty():
        return tops.select("tree", F.col("place").alias("block"), F.array().cast(_STEPS).alias("path"), F.col("node").alias("root"))
    higher = _above(space, tops).withColumnRenamed("path", "rest")
    return space.table(_climb(tops, True).join(higher, ["tree", "block"])
                       .select("tree", F.col("place").alias("block"), F.concat("path", "rest").alias("path"), "root"))


def prove_documents(spark: SparkSession, documents: DataFrame, received: str = "text") -> DataFrame:
    """Record a manifest of ``documents`` and check every row against its root.

    ``received`` names the column with the text as it was read again later; its digest is folded with the recorded siblings,
    level by level. Returns per row doc_id, its ``leaf``, the ``subroot`` of its source, the ``root`` of all, the siblings
    joined as one string, ``folded_root`` and ``verified``, which tells whether that is the root.

    Documents without a source have a tree of their own, which comes first. Null columns differ from empty ones. Repeated
    rows and ids are leaves of their own, side by side. An empty table gives no rows. Other columns are not covered.
    """
    space = Workspace(spark, "manifest")
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    # null sorts first, and no source is equal to it
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = space.table(documents.select(tree.alias("tree"), "doc_id", leaf_digest(*columns, F.col("text")).alias("node"),
                                          leaf_digest(*columns, F.col(received)).alias("now")))
    leaves = _number(space, leaves, ["doc_id", "node"])
    inner = _above(space, leaves)
    sources = inner.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("root").alias("node"))
    sources = _number(space, sources, ["source"])
    outer = _climb(sources, True).join(_above(space, sources).withColumnRenamed("path", "rest"), ["tree", "block"])
    outer = outer.select(F.col("source").alias("tree"), F.concat("path", "rest").alias("outer"), F.col("root").alias("whole"))
    above = space.table(inner.join(outer, "tree").select("tree", "block", F.concat("path", "outer").alias("rest"),
                                                         F.col("root").alias("subroot"), F.col("whole").alias("root")))
    rows = _climb(leaves, True).join(above, ["tree", "block"]).withColumn("path", F.concat("path", "rest"))
    folded = F.aggregate("path", F.col("now"), lambda now, step: _digest(step["before"], now, step["after"]))
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    return (rows.select("doc_id", F.col("node").alias("leaf"), "subroot", "root", siblings.alias("siblings"), folded.alias("folded_root"))
                .withColumn("verified", F.col("folded_root") == F.col("root")))
