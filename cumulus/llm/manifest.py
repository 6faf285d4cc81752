"""A Merkle manifest of a dataset: one digest per document, one per tree of documents, one for all.

Documents of a tree (say, a language) are numbered in order. Every run of ``FAN`` neighbours is hashed
to their parent, and so on up to one root per tree; the roots are hashed in the same way to one root for
the dataset. Whoever holds that root can check a single document against the siblings on its path.

The nodes of a level stand on the rows of their first leaf. Siblings are then a fixed number of rows
away: window functions look that far back and ahead, masked by the node's slot and the length of its
run, and the first child of a run hashes the parent. A block of ``FAN ** LEVELS`` leaves climbs all its
levels after a single shuffle. Blocks are small, so a tree with most of the documents is spread as widely
as any other, and the roots of the blocks form the next, far smaller table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.session import shared_dir

FAN = 8
LEVELS = 3
BLOCK = FAN**LEVELS
PARTITION_BITS = 33  # of monotonically_increasing_id: the row's place in its partition


def digest_of(*values: str | Column) -> Column:
    """SHA-256 of some values: each as its length in bytes, a colon and its text, or ``-`` for null."""

    def framed(value: str | Column) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, values)), 256)


def _numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Add ``tree_start``, which names a row's tree, its place ``pos`` there and the tree's ``size``.

    Trees follow each other by their value, null first. Rows are dealt by ranges of the whole order and
    stored, so the place in a partition and the sizes of earlier ones give the place among all.
    """
    keys = [F.col(c).asc_nulls_first() for c in (tree, *order)]
    dealt = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_at", PARTITION_BITS)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = parts.select("_part", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.shiftleft("_part", PARTITION_BITS)).alias("_offset"))
    placed = dealt.withColumn("_part", part).join(F.broadcast(offsets), "_part").withColumn("_at", F.col("_at") + F.col("_offset"))
    trees = placed.groupBy(F.col(tree).alias("_tree")).agg(F.min("_at").alias("tree_start"), F.count(F.lit(1)).alias("size"))
    joined = placed.join(trees, placed[tree].eqNullSafe(trees["_tree"]))
    return joined.select(*rows.columns, "tree_start", (F.col("_at") - F.col("tree_start")).alias("pos"), "size")


def _climbed(nodes: DataFrame) -> DataFrame:
    """Climb ``LEVELS`` levels from ``nodes`` (tree_start, pos, size, node).

    Adds ``block``, the ``path`` to the block's root as the digests left and right of each node on it,
    and ``root``, the digest of the block. A level that starts with a single node is already the tree's root.
    """
    inside = Window.partitionBy("tree_start", "block").orderBy("pos")
    rows = nodes.withColumns({"block": F.floor(F.col("pos") / BLOCK), "_node0": F.col("node")})
    for level in range(LEVELS):
        step, node = FAN**level, f"_node{level}"
        place, width = F.floor(F.col("pos") / step), F.ceil(F.col("size") / step)
        slot = place % FAN
        run = F.least(F.lit(FAN), width - place + slot)
        before = [F.when(slot >= k, F.lag(node, k * step).over(inside)) for k in range(FAN - 1, 0, -1)]
        after = [F.when(slot + k < run, F.lead(node, k * step).over(inside)) for k in range(1, FAN)]
        stands = (F.col("pos") % step == 0) & (width > 1)
        siblings = F.struct(F.concat_ws("", *before).alias("left"), F.concat_ws("", *after).alias("right"))
        rows = rows.withColumn("_siblings", F.when(stands, siblings))
        parent = F.when(stands, F.sha2(F.concat(node, "_siblings.right"), 256)).otherwise(F.col(node))
        rows = rows.withColumns({
            f"_path{level}": F.last("_siblings", ignorenulls=True).over(inside),
            f"_node{level + 1}": F.when(F.col("pos") % (step * FAN) == 0, parent),
        })
    path = F.filter(F.array(*[f"_path{k}" for k in range(LEVELS)]), lambda level: level.isNotNull())
    return rows.select(*nodes.columns, "block", path.alias("path"), F.first(f"_node{LEVELS}").over(inside).alias("root"))


def _rooted(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree_start, pos, size, node and others) with the ``path`` to their tree's ``root``."""
    climbed = _climbed(nodes)
    if (nodes.agg(F.max("size")).first()[0] or 0) <= BLOCK:
        return climbed.drop("block")
    blocks = _climbed(nodes.select("tree_start", "pos", "size", "node")).filter(F.col("pos") % BLOCK == 0)
    upper = _rooted(blocks.select("tree_start", F.col("block").alias("pos"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("root").alias("node")).checkpoint())
    above = upper.select(F.col("tree_start"), F.col("pos").alias("block"), F.col("path").alias("_above"), F.col("root").alias("_root"))
    joined = climbed.join(above, ["tree_start", "block"])
    return joined.select(*nodes.columns, F.concat("path", "_above").alias("path"), F.col("_root").alias("root"))


def folded(node: str | Column, path: str | Column) -> Column:
    """The root that a leaf's digest gives with the siblings on its ``path``."""
    return F.aggregate(path, F.col(node) if isinstance(node, str) else node, lambda below, level: F.sha2(F.concat(level["left"], below, level["right"]), 256))


def proof_digest(path: str | Column) -> Column:
    """SHA-256 of all siblings on a ``path``, from the leaf upwards and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def merkle_manifest(leaves: DataFrame, tree: str, order: str, leaf: str = "leaf") -> DataFrame:
    """Add to every row of ``leaves`` the ``subroot`` of its tree, the ``root`` of all, and its ``path``.

    Rows with the same value of ``tree``, null included, form one tree, in ascending ``order`` (null
    first); rows that share an ``order`` follow by their digests, so the roots don't depend on how the
    rows lie in files. ``path`` lists the siblings' digests level by level from the leaf to the root of
    all. A tree of one leaf has that leaf as its root. An empty table gives no rows. Columns of
    ``leaves`` with the added names are replaced.
    """
    shared_dir(leaves.sparkSession)
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "path")]
    row = F.struct(*[F.col(f"`{c}`") for c in kept])
    own = leaves.select(row.alias("row"), F.col(tree).alias("tree"), F.col(order).alias("order"), F.col(leaf).alias("node"))
    low = _rooted(_numbered(own, "tree", ["order", "node"]))
    subroots = low.filter("pos = 0").select(F.col("tree_start").alias("first"), F.col("root").alias("node"), F.lit(0).alias("all"))
    top = _rooted(_numbered(subroots, "all", ["first"]))
    above = top.select(F.col("first").alias("tree_start"), F.col("path").alias("_above"), F.col("root").alias("_root"))
    joined = low.withColumnRenamed("root", "subroot").join(above, "tree_start")
    return joined.select("row.*", "subroot", F.col("_root").alias("root"), F.concat("path", "_above").alias("path"))
