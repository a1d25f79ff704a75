"""Theme hierarchy: licensed flags, root lineage and faulty branches.

Themes form an adjacency list `(id, parent_id)` where a NULL parent marks a
root. One upward walk answers every hierarchy question: from each theme it
follows `parent_id` upwards, remembering the themes passed, and stops at a NULL
parent, at a parent that is no theme, or at a theme already passed. The walk
of a theme therefore always ends, even in cycles, and its chain of visited ids
tells whether it reaches a root (and through which path), whether any ancestor
is licensed, and otherwise why it reaches no root.

Every round joins the walk to itself and doubles its reach, so neither depth
nor the number of themes meets a recursion limit.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitbase.plans.workspace import written


# Rounds of the walk that share a job.
ROUNDS_AT_ONCE = 3


def _edges(themes: DataFrame) -> DataFrame:
    return themes.select("id", "parent_id").where(F.col("id").isNotNull()).dropDuplicates(["id", "parent_id"])


def _further(walk: DataFrame) -> DataFrame:
    """Twice the reach: each open chain goes on with the chain of its last parent."""
    further = walk.select(F.col("id").alias("next_id"), F.col("chain").alias("next_chain"), F.col("last_parent").alias("next_parent"))
    on = F.col("open") & (F.col("last_parent") == F.col("next_id"))
    joined = walk.join(further, on, "left")
    chain = F.when(F.col("next_id").isNull(), F.col("chain")).otherwise(F.concat("chain", "next_chain"))
    parent = F.when(F.col("next_id").isNull(), F.col("last_parent")).otherwise(F.col("next_parent"))
    walk = joined.select("id", chain.alias("chain"), parent.alias("last_parent"), (F.col("open") & F.col("next_id").isNotNull()).alias("open"))
    # A chain that came back to a theme ends before it; so does one whose next theme is in it.
    passed = F.size(F.array_distinct("chain"))
    return walk.select(
        "id", F.slice("chain", F.lit(1), passed).alias("chain"),
        F.when(passed < F.size("chain"), F.get("chain", passed)).otherwise(F.col("last_parent")).alias("last_parent"), "open",
    ).withColumn("open", F.col("open") & F.col("last_parent").isNotNull() & ~F.coalesce(
        F.array_contains("chain", F.col("last_parent")), F.lit(False)))


def theme_walk(themes: DataFrame) -> DataFrame:
    """`(id, parent_id, chain, last_parent)`: each theme's ancestor chain, itself first.

    `last_parent` is the parent of the chain's last theme: NULL when the chain
    ends at a root; otherwise an id already in the chain (a cycle) or an id
    that is no theme (a dangling parent).
    """
    edges = _edges(themes)
    walk = edges.select("id", F.array("id").alias("chain"), F.col("parent_id").alias("last_parent"), F.lit(True).alias("open"))
    # Each round appends the chain of the last parent, so chains double until
    # they end; a hierarchy of depth d takes about log2(d) rounds.
    while True:
        for _ in range(ROUNDS_AT_ONCE):
            walk = _further(walk)
        # A table tells plans its true size, so that it is broadcast to the sets and not the other way round.
        walk = written(walk, "themes")
        if not walk.where("open").head(1):
            break
    longest = walk.groupBy("id").agg(F.max_by(F.struct("chain", "last_parent"), F.size("chain")).alias("fin"))
    return longest.join(edges, "id").select("id", "parent_id", "fin.chain", "fin.last_parent")


def licensed_root_flag(themes: DataFrame, licensed_ids: Iterable[int]) -> DataFrame:
    """Themes with `is_licensed_root`: true exactly when the id is in the configured list."""
    ids = [int(i) for i in licensed_ids]
    return themes.select(
        "id", "name", "parent_id",
        F.coalesce(F.col("id").isin(ids), F.lit(False)).alias("is_licensed_root"),
    )


def licensed_themes(walk: DataFrame, licensed_ids: Iterable[int]) -> DataFrame:
    """`(id, is_licensed)`: true if the theme or any ancestor it reaches is a licensed id."""
    ids = F.array(*[F.lit(int(i)).cast("bigint") for i in licensed_ids])
    return walk.select("id", F.coalesce(F.arrays_overlap("chain", ids), F.lit(False)).alias("is_licensed"))


def propagate_flag(walk: DataFrame, themes: DataFrame, flag: str) -> DataFrame:
    """`(id, <flag>)`: true if the boolean column `flag` is true for the theme or any ancestor it reaches."""
    flagged = themes.where(F.col(flag)).select(F.col("id").alias("ancestor")).distinct()
    reached = walk.select("id", F.explode("chain").alias("ancestor")).join(flagged, "ancestor", "left_semi").select("id").distinct()
    return walk.select("id").join(reached.withColumn(flag, F.lit(True)), "id", "left").select("id", F.coalesce(flag, F.lit(False)).alias(flag))


def theme_lineage(walk: DataFrame) -> DataFrame:
    """`(id, root_id, depth, path)` for every theme whose parent chain ends at a root."""
    return walk.where(F.col("last_parent").isNull()).select(
        "id",
        F.element_at("chain", -1).alias("root_id"),
        (F.size("chain") - 1).cast("int").alias("depth"),
        F.reverse("chain").alias("path"),
    )


def hierarchy_faults(walk: DataFrame) -> DataFrame:
    """Themes that reach no root: self_parent, cycle, dangling_parent or below_fault."""
    pid = F.col("parent_id")
    return walk.where(F.col("last_parent").isNotNull()).select(
        "id", "parent_id",
        F.when(pid == F.col("id"), "self_parent")
        .when(F.col("last_parent") == F.col("id"), "cycle")
        .when((F.size("chain") == 1) & ~F.array_contains("chain", F.col("last_parent")), "dangling_parent")
        .otherwise("below_fault").alias("fault"),
    )


def theme_breakdown(brick_sets: DataFrame, themes: DataFrame, lineage: DataFrame) -> DataFrame:
    """Sets under each root theme, counting the whole subtree."""
    per_theme = brick_sets.groupBy(F.col("theme_id").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    per_root = per_theme.join(lineage.select("id", "root_id"), "id").groupBy("root_id").agg(F.sum("n").alias("n_sets"))
    roots = themes.where(F.col("parent_id").isNull()).select(F.col("id").alias("root_id"), F.col("name").alias("root_name"))
    return per_root.join(roots, "root_id").select("root_id", "root_name", "n_sets")


def sets_with_root(rows_with_theme: DataFrame, lineage: DataFrame) -> DataFrame:
    """Attach `root_id` to rows carrying `theme_id`; rows of unmapped themes drop out."""
    return rows_with_theme.join(lineage.select(F.col("id").alias("theme_id"), "root_id"), "theme_id")
