"""Small hand-built catalog with one row per trap: ties, spares, orphans, cycles and self-parents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kitbase.schemas import SCHEMAS

THEMES = [(1, "Root one", None), (2, "Root two", None), (3, "Child", 2), (4, "Grandchild", 3), (5, "Flagged child", 1),
          (6, "Below flagged", 5), (7, "Self parent", 7)]
CYCLE_THEMES = [(8, "Cycle a", 9), (9, "Cycle b", 8), (10, "Cycle c", 11), (11, "Cycle d", 10)]
LICENSED = (2, 5)
SETS = [("A", 4), ("B", 4), ("C", 1), ("D", 6), ("E", 7), ("F", 99), ("G", None)]
INVENTORIES = [(10, 1, "A"), (11, 2, "A"), (20, 1, "B"), (30, 1, "C"), (31, 1, "C"), (40, 1, "D"), (60, 1, "F"),
               (70, 1, "G"), (80, 1, "Z")]
LINES = [(10, 1, False), (11, 1, False), (11, 2, False), (11, 2, False), (11, 3, True), (20, 1, False), (20, 2, None),
         (30, 1, False), (31, 1, False), (40, 1, True), (60, None, False), (70, 1, False), (80, 1, False)]
FIGURES = [(10, 5), (11, 1), (11, 1), (40, 1), (80, 1)]


def frames(spark: SparkSession, with_cycles: bool = False) -> dict[str, DataFrame]:
    themes = THEMES + (CYCLE_THEMES if with_cycles else [])
    return {
        "themes": spark.createDataFrame(themes, SCHEMAS["themes"]),
        "brick_sets": spark.createDataFrame(
            [(s, f"Set {s}", 2020, t, 10) for s, t in SETS], SCHEMAS["brick_sets"]),
        "inventories": spark.createDataFrame(INVENTORIES, SCHEMAS["inventories"]),
        # Every line has quantity 4, so summing quantities instead of counting lines shows.
        "inventory_parts": spark.createDataFrame(
            [(i, f"p{c}", c, 4, s) for i, c, s in LINES], SCHEMAS["inventory_parts"]),
        "inventory_minifigs": spark.createDataFrame(
            [(i, f"fig-{n}", q) for n, (i, q) in enumerate(FIGURES)], SCHEMAS["inventory_minifigs"]),
    }
