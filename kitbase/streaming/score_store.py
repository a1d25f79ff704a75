"""Complexity scores kept current through weekly supplier batches, without counting all inventory lines again.

The store keeps, for each current inventory, its non-spare lines by colour, and for each set its lines and colours. A
batch adds new versions of the inventories it lists; only their sets are summed up again. Since a theme's mean moves
with each of its sets, the other sets of these themes then get new scores from the stored sums.

Every step writes a folder of its own and is recorded only once that is whole. So a step that was stopped leaves no
trace in the store, and batches that are recorded already change nothing when they come again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kitbase.operators import definitions
from kitbase.operators.explore import COMPLEX_CUTOFF

# Stands for what held before the first batch.
GIVEN = -(1 << 31)
STEPS = "folder string, last_batch int, at long"
CHANGES = "batch_id int, set_num string, now_complex boolean, old_score double, new_score double"


def _by_colour(lines: DataFrame) -> DataFrame:
    """One row for each version of an inventory with its non-spare lines by colour, from (set_num, inventory_id, batch_id,
    color_id, is_spare). The colours of one inventory are few."""
    counts = lines.groupBy("set_num", "inventory_id", "batch_id", "color_id").agg(F.count_if(F.col("is_spare") == F.lit(False)).alias("n"))
    return counts.groupBy("set_num", "inventory_id", "batch_id").agg(
        F.collect_list(F.when(F.col("n") > 0, F.struct("color_id", "n"))).alias("colours"))


def _set_sums(versions: DataFrame) -> DataFrame:
    """(set_num, batch_id, lines, colours) from inventory versions that hold after `batch_id`."""
    rows = versions.select("set_num", "batch_id", F.explode_outer("colours").alias("c"))
    per_colour = rows.groupBy("set_num", "batch_id", "c.color_id").agg(F.coalesce(F.sum("c.n"), F.lit(0)).alias("n"))
    return per_colour.groupBy("set_num", "batch_id").agg(F.sum("n").alias("lines"), F.count("color_id").alias("colours"))


def _last(states: str, upto: Column) -> Column:
    """The last state of an ordered array that `upto` lets pass."""
    return F.get(states, F.size(F.filter(states, lambda s: upto(s["batch_id"]))) - 1)


def _score(state: str, total: str, sets: str) -> Column:
    lines, colours = F.col(f"{state}.lines"), f"{state}.colours"
    return F.when(lines > 0, F.expr(definitions.complexity(f"{state}.lines", f"({total} / {sets})", colours)))


def standing_changes(states: DataFrame, brick_sets: DataFrame, threshold: float = COMPLEX_CUTOFF) -> DataFrame:
    """The sets that become, or stop being, unusually complex with a batch.

    `states` has each set's (set_num, batch_id, lines, colours): one at GIVEN, and one for each batch that changed it.
    """
    themed = states.join(brick_sets.where(F.col("theme_id").isNotNull()).select("set_num", "theme_id"), "set_num")
    # A set has no more states than there are new batches, and one.
    sets = themed.groupBy("set_num", "theme_id").agg(F.array_sort(F.collect_list(F.struct("batch_id", "lines", "colours"))).alias("states"))
    by_set = Window.partitionBy("set_num").orderBy("batch_id")
    before = F.coalesce(F.lag("lines").over(by_set), F.lit(0))
    steps = themed.select("theme_id", "batch_id", (F.col("lines") - before).alias("lines"),
                          ((F.col("lines") > 0).cast("int") - (before > 0).cast("int")).alias("sets"))
    steps = steps.groupBy("theme_id", "batch_id").agg(F.sum("lines").alias("lines"), F.sum("sets").alias("sets"))
    by_theme = Window.partitionBy("theme_id").orderBy("batch_id")
    themes = steps.select("theme_id", "batch_id", F.sum("lines").over(by_theme).alias("total"), F.sum("sets").over(by_theme).alias("sets"))
    themes = themes.select("*", F.lag("total").over(by_theme).alias("old_total"), F.lag("sets").over(by_theme).alias("old_sets")).where(
        F.col("batch_id") > GIVEN)
    batch = F.col("batch_id")
    pairs = sets.join(themes, "theme_id").select(
        "set_num", "batch_id", "total", "sets", "old_total", "old_sets",
        _last("states", lambda b: b < batch).alias("old"), _last("states", lambda b: b <= batch).alias("new"))
    scored = pairs.select("batch_id", "set_num", _score("old", "old_total", "old_sets").alias("old_score"), _score("new", "total", "sets").alias("new_score"))
    above = lambda c: F.coalesce(F.col(c) > threshold, F.lit(False))
    return scored.where(above("old_score") != above("new_score")).select("batch_id", "set_num", above("new_score").alias("now_complex"), "old_score", "new_score")


class ScoreStore:
    """Scores of one catalog under `root`: `start` once, then `apply` valid feed lines as their batches arrive."""

    def __init__(self, spark: SparkSession, root: str, inventories: DataFrame, brick_sets: DataFrame):
        self.spark, self.root, self.brick_sets = spark, root.rstrip("/"), brick_sets
        self.latest = definitions.run(definitions.LATEST_INVENTORY, inventories=inventories)

    def _steps(self) -> list:
        """The recorded steps in order; there is one for each run."""
        try:
            return self.spark.read.schema(STEPS).parquet(f"{self.root}/steps").orderBy("at").collect()
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return []
            raise

    def _stored(self, name: str, steps: list) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.root}/{s.folder}/{name}" for s in steps])

    def _record(self, folder: str, last_batch: int, steps: list) -> None:
        self.spark.createDataFrame([(folder, last_batch, len(steps))], STEPS).coalesce(1).write.mode("append").parquet(f"{self.root}/steps")

    def _write(self, df: DataFrame, folder: str, name: str) -> DataFrame:
        df.write.parquet(f"{self.root}/{folder}/{name}")
        return self.spark.read.parquet(f"{self.root}/{folder}/{name}")

    def start(self, inventory_parts: DataFrame) -> None:
        """Counts the given lines; a store that has been started stays as it is."""
        if self._steps():
            return
        folder = uuid.uuid4().hex
        lines = inventory_parts.select("inventory_id", "color_id", "is_spare", F.lit(GIVEN).alias("batch_id")).repartition(
            definitions.tasks_for(inventory_parts), "inventory_id").join(self.latest, "inventory_id")
        self._write(_set_sums(self._write(_by_colour(lines), folder, "inventories")), folder, "sets")
        self._record(folder, GIVEN, [])

    def apply(self, valid: DataFrame) -> DataFrame:
        """Takes in the batches of `valid` that are newer than all before, and returns the changes in standing they made."""
        steps = self._steps()
        new = valid.where(F.col("batch_id") > max(s.last_batch for s in steps))
        last_batch = new.agg(F.max("batch_id")).first()[0]
        if last_batch is None:
            return self.spark.createDataFrame([], CHANGES)
        folder = uuid.uuid4().hex
        listed = self._write(_by_colour(new.select("inventory_id", "color_id", "is_spare", "batch_id").join(self.latest, "inventory_id")),
                             folder, "inventories")
        # After each batch that lists one of its inventories, a set has the newest version of all of them.
        touched = listed.groupBy("set_num").agg(F.collect_set("batch_id").alias("batches"))
        before = self._stored("inventories", steps).join(touched, "set_num", "left_semi").groupBy("set_num", "inventory_id").agg(
            F.max_by("colours", "batch_id").alias("colours"), F.lit(GIVEN).alias("batch_id"))
        in_order = Window.partitionBy("inventory_id").orderBy("batch_id")
        versions = before.unionByName(listed).withColumn("next_batch", F.lead("batch_id").over(in_order)).join(touched, "set_num")
        holds = F.filter("batches", lambda b: (b >= F.col("batch_id")) & F.coalesce(b < F.col("next_batch"), F.lit(True)))
        sums = self._write(_set_sums(versions.select("set_num", F.explode(holds).alias("batch_id"), "colours")), folder, "sets")
        known = self._stored("sets", steps).groupBy("set_num").agg(
            F.max_by(F.struct("lines", "colours"), "batch_id").alias("s")).select("set_num", F.lit(GIVEN).alias("batch_id"), "s.*")
        changes = self._write(standing_changes(known.unionByName(sums), self.brick_sets), folder, "changes")
        self._record(folder, last_batch, steps)
        return changes

    def changes(self) -> DataFrame:
        """All changes so far."""
        steps = [s for s in self._steps() if s.last_batch > GIVEN]
        return self._stored("changes", steps) if steps else self.spark.createDataFrame([], CHANGES)
