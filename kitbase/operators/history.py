"""The history of inventory lines through the weekly supplier batches.

A batch that lists an inventory replaces all its lines, so an inventory has one version for each such batch, behind the
one it was given with. A line, with the number of its copies, holds for a stretch of neighbouring versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kitbase.operators.definitions import tasks_for
from kitbase.operators.feed import LINE_COLUMNS


def inventory_line_history(inventory_parts: DataFrame, valid: DataFrame) -> DataFrame:
    """(the line, n_copies, from_batch, to_batch): each line for as long as it stays with the same number of copies.

    `valid` has the feed's valid lines, all weeks together. `from_batch` is null for a line that was there before the
    first batch, `to_batch` for one that still holds. Lines are dealt out once, by inventory; counts, versions and
    windows all stay within it. A window holds one line's versions, which are no more than there are batches.
    """
    line = [*LINE_COLUMNS]
    given = inventory_parts.select(*line, F.lit(None).cast("int").alias("batch_id"))
    fed = valid.where(F.col("batch_id").isNotNull()).select(*line, "batch_id")
    counted = given.unionByName(fed).repartition(tasks_for(inventory_parts), "inventory_id").groupBy(*line, "batch_id").agg(
        F.count(F.lit(1)).alias("n_copies"))
    # The batches that list an inventory, in order: the n-th one begins its version n and ends the one before.
    batches = valid.groupBy("inventory_id").agg(F.sort_array(F.collect_set("batch_id")).alias("batches"))
    version = F.coalesce(F.array_position("batches", F.col("batch_id")), F.lit(0)).cast("int")
    versions = counted.join(batches, "inventory_id", "left").withColumn("version", version).select(
        *line, "n_copies", "version", "batch_id", F.get("batches", F.col("version")).alias("next_batch"))

    # Versions without a gap and with equal copies keep the same distance to their rank.
    same = Window.partitionBy(*line, "n_copies").orderBy("version")
    stretch = F.col("version") - F.row_number().over(same)
    rows = versions.withColumn("stretch", stretch)
    return rows.groupBy(*line, "n_copies", "stretch").agg(
        F.min_by("batch_id", "version").alias("from_batch"), F.max_by("next_batch", "version").alias("to_batch")).drop("stretch")


def lines_after(history: DataFrame, batch_id: int) -> DataFrame:
    """The inventory lines as they were after a batch, copies repeated."""
    holds = (F.coalesce(F.col("from_batch") <= batch_id, F.lit(True)) & F.coalesce(F.col("to_batch") > batch_id, F.lit(True)))
    return history.where(holds).withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("n_copies").cast("int")))).select(*LINE_COLUMNS)
