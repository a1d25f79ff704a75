"""A Merkle manifest of a dataset: one digest for all of it, and for every row a short proof that it belongs to it.

Rows of one group, such as a language, are the leaves of a tree; the groups' roots are the leaves of the tree above.
Nodes are numbered from left to right without gaps, so a node's siblings stand at fixed distances before and behind
it: lag and lead columns fetch them, masked by the node's slot among its siblings and by the end of the level. The first
child hashes the parent. Trees are climbed in blocks of some levels, so no task holds more than one block of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitbase.llm.work import written

ARITY = 2
# A block has at most this many leaves; it is climbed in one task.
BLOCK_LEAVES = 1024


def joined_digest(*parts: Column) -> Column:
    """SHA-256 in hex of the parts, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*fields: Column) -> Column:
    """The digest of a row: `-` for each null field, else its UTF-8 bytes behind their number and a colon."""
    texts = [f.cast("string") for f in fields]
    return joined_digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; another one than the manifest's if either was changed."""
    return F.aggregate(proof, leaf, lambda node, siblings: joined_digest(siblings["left"], node, siblings["right"]))


def proof_digest(proof: Column) -> Column:
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def _block_levels(arity: int) -> int:
    levels = 1
    while arity ** (levels + 1) <= BLOCK_LEAVES:
        levels += 1
    return levels


def _placed(rows: DataFrame, group: Sequence[str], order: Sequence[str], arity: int) -> DataFrame:
    """`rows` with `tree`, a number for the group, `place`, the row's number in it from 0, and `height`, the levels above.

    Rows are sorted over all tasks. Numbers within a task and the few counts of tasks give those within a group.
    """
    rows = written(rows.orderBy(*group, *order).withColumn("at", F.monotonically_increasing_id()), "merkle")
    rows = rows.withColumn("part", F.shiftright("at", 33))
    counts = rows.groupBy(*group, "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(*group)
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    powers = [arity ** i for i in range(63) if arity ** i < 1 << 63]
    height = F.size(F.filter(F.array(*[F.lit(p).cast("long") for p in powers]), lambda p: p < F.sum("n").over(whole)))
    starts = counts.select(*group, "part", "first", F.min("first").over(whole).alias("tree"), height.alias("height"),
                           F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return rows.join(starts, [*group, "part"]).withColumn("place", F.col("at") - F.col("first") + F.col("start")).drop(
        "at", "part", "first", "start")


def _climbed(nodes: DataFrame, levels: int, arity: int) -> DataFrame:
    """`nodes` (tree, place, height, digest, others) with `proof`, their siblings in the next `levels` levels, and `top`,
    the digest above these."""
    block = Window.partitionBy("tree", "block").orderBy("place")
    nodes = nodes.withColumn("block", F.floor(F.col("place") / arity ** levels))
    for level in range(levels):
        # A node stands in the row of its first leaf.
        step = arity ** level
        slot = F.pmod(F.floor(F.col("place") / step), F.lit(arity))
        is_node = (F.pmod("place", F.lit(step)) == 0) & (F.col("height") > level)
        before = [F.when(slot >= i, F.lag("digest", i * step).over(block)) for i in range(arity - 1, 0, -1)]
        behind = [F.when(slot < arity - i, F.lead("digest", i * step).over(block)) for i in range(1, arity)]
        nodes = nodes.withColumn("siblings", F.struct(F.concat_ws("", *before).alias("left"), F.concat_ws("", *behind).alias("right")))
        nodes = nodes.withColumn(f"siblings_{level}", F.when(is_node, F.col("siblings"))).withColumn(
            "digest", F.when(is_node & (slot == 0), joined_digest(F.col("digest"), F.col("siblings.right")))
            .when(F.col("height") <= level, F.col("digest")))
    # The nodes above a row are the last ones at or before it.
    so_far = block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    path = [F.last(f"siblings_{level}", ignorenulls=True).over(so_far) for level in range(levels)]
    return nodes.withColumns({"proof": F.array(*path), "top": F.first("digest").over(so_far)}).withColumn(
        "proof", F.filter("proof", lambda s: s.isNotNull())).drop("siblings", "digest", *[f"siblings_{i}" for i in range(levels)])


def _to_the_root(nodes: DataFrame, height: int, arity: int) -> DataFrame:
    """`_climbed`, but up to the roots of trees with up to `height` levels."""
    levels = _block_levels(arity)
    if height <= levels:
        return _climbed(nodes, max(1, height), arity)
    low = written(_climbed(nodes, levels, arity), "merkle")
    tops = low.where(F.pmod("place", F.lit(arity ** levels)) == 0).select(
        "tree", F.col("block").alias("place"), F.greatest(F.col("height") - levels, F.lit(0)).alias("height"), F.col("top").alias("digest"))
    high = _to_the_root(tops, height - levels, arity).select(
        "tree", F.col("place").alias("block"), F.col("proof").alias("__above"), F.col("top").alias("__root"))
    return low.join(high, ["tree", "block"]).withColumns(
        {"proof": F.concat("proof", "__above"), "top": F.col("__root")}).drop("__above", "__root")


def _trees(rows: DataFrame, group: Sequence[str], order: Sequence[str], arity: int) -> DataFrame:
    placed = written(_placed(rows, group, order, arity), "merkle")
    return _to_the_root(placed, placed.agg(F.max("height")).first()[0] or 0, arity)


def manifest(docs: DataFrame, leaf: Column, group_column: str = "lang", id_column: str = "doc_id", arity: int = ARITY,
             carried: dict[str, Column] | None = None) -> DataFrame:
    """(id, leaf, subroot, root, proof, and the `carried` columns) for every row of `docs`.

    `leaf` is a row's digest. Within a group rows ascend by id, those without one first; rows that share an id ascend by
    leaf. Each `arity` neighbours become one node, fewer at the end of a level, until one is left: the group's subroot.
    The subroots, by group in the order of UTF-8 bytes and null first, become the root in the same way. `proof` has the
    joined digests of the siblings to the left and right for each level, from the leaf to the root.
    No rows give no rows. Other columns of `docs` are read only if `leaf` or `carried` uses them.
    """
    group, name = ("has_group", "group"), F.col(group_column).cast("string")
    extra = carried or {}
    leaves = written(docs.select(name.isNotNull().alias("has_group"), F.coalesce(name, F.lit("")).alias("group"),
                                 F.col(id_column).alias("id"), leaf.alias("digest"), F.struct(
                                     leaf.alias("leaf"), *[c.alias(n) for n, c in extra.items()]).alias("own")), "merkle")
    low = written(_trees(leaves, group, ("id", "digest"), arity), "merkle")
    subroots = low.where("place = 0").select(*group, F.col("top").alias("digest"), F.lit(0).alias("all"))
    high = _trees(subroots, ("all",), group, arity).select(*group, F.col("proof").alias("above"), F.col("top").alias("root"))
    return low.join(high, [*group]).select("id", "own.leaf", F.col("top").alias("subroot"), "root",
                                           F.concat("proof", "above").alias("proof"), *[f"own.{n}" for n in extra])
