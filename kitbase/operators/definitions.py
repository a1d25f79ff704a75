"""The certified metrics, each defined once in Spark SQL.

Names in braces stand for inputs. `run` fills them with DataFrames, and
`inline` with table names or other definitions, so that the published catalog
views and the DataFrame jobs follow the same text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Inventory lines that one task joins and groups, some 100 MB.
LINES_PER_TASK = 1_000_000

LATEST_INVENTORY = """
SELECT i.set_num, i.id AS inventory_id
FROM {inventories} i
JOIN (
  SELECT set_num, max(version) AS top_version FROM {inventories}
  WHERE set_num IS NOT NULL AND version IS NOT NULL GROUP BY set_num
) t ON i.set_num = t.set_num AND i.version = t.top_version
"""

# Non-spare lines and their pieces per set and colour. A NULL spare flag isn't false, so such lines don't count.
# Lines are dealt out by inventory and summed up there; only the sums are dealt out again, by set. `tasks_for` gives
# the number of tasks: Spark's own choice goes by compressed bytes, of which a line has very few.
COLOUR_LINES = """
SELECT set_num, color_id, sum(n) AS n, sum(pieces) AS pieces
FROM (
  SELECT /*+ REPARTITION({tasks}, set_num) */ l.set_num, p.color_id, p.n, p.pieces
  FROM (
    SELECT inventory_id, color_id, count(*) AS n, sum(quantity) AS pieces
    FROM (SELECT /*+ REPARTITION({tasks}, inventory_id) */ inventory_id, color_id, quantity FROM {inventory_parts} WHERE is_spare = false)
    GROUP BY inventory_id, color_id
  ) p JOIN {latest} l ON p.inventory_id = l.inventory_id
)
GROUP BY set_num, color_id
"""

NON_SPARE_COUNTS = """
SELECT set_num, sum(n) AS non_spare_parts, count(color_id) AS unique_colors FROM {colour_lines} GROUP BY set_num
"""

FIGURE_COUNTS = """
SELECT l.set_num, CAST(coalesce(sum(f.q), 0) AS BIGINT) AS total_figures
FROM {latest} l
LEFT JOIN (SELECT inventory_id, sum(quantity) AS q FROM {inventory_minifigs} GROUP BY inventory_id) f
  ON f.inventory_id = l.inventory_id
GROUP BY l.set_num
"""

IP_DEPENDENCY_FLAG = """
SELECT b.set_num, b.theme_id, l.is_licensed AS ip_dependent
FROM {brick_sets} b JOIN {licensed} l ON b.theme_id = l.id
"""


def complexity(lines: str, theme_mean: str, colours: str) -> str:
    """The certified score of a set from its non-spare lines, their mean in its theme, and its colours."""
    return f"round({lines} / {theme_mean} * (1 + ln(1 + {colours})), 4)"


# The theme mean is an aggregate joined back, not a window, so a theme with a large share of all sets
# is combined before the shuffle.
SET_COMPLEXITY_SCORE = """
WITH themed AS (
  SELECT c.set_num, b.theme_id, c.non_spare_parts, c.unique_colors
  FROM {counts} c JOIN {brick_sets} b ON b.set_num = c.set_num WHERE b.theme_id IS NOT NULL
),
means AS (SELECT theme_id, avg(non_spare_parts) AS m FROM themed GROUP BY theme_id)
SELECT t.set_num, t.theme_id, t.non_spare_parts, t.unique_colors,
       round(m.m, 2) AS avg_non_spare_parts_by_theme,
       """ + complexity("t.non_spare_parts", "m.m", "t.unique_colors") + """ AS set_complexity_score
FROM themed t JOIN means m ON t.theme_id = m.theme_id
"""

FIGURE_DENSITY = """
SELECT c.set_num, f.total_figures, c.non_spare_parts,
       round(f.total_figures / c.non_spare_parts, 6) AS figure_density
FROM {counts} c JOIN {figures} f ON c.set_num = f.set_num
"""


def tasks_for(lines: DataFrame) -> int:
    """Tasks for work on inventory lines: at least one for each core, and more for large tables, so that none grows with them."""
    return max(lines.sparkSession.sparkContext.defaultParallelism, -(-lines.count() // LINES_PER_TASK))


def run(definition: str, **inputs: DataFrame | int) -> DataFrame:
    spark = next(iter(inputs.values())).sparkSession
    return spark.sql(definition, **inputs)


def inline(definition: str, **inputs: str | int) -> str:
    """The definition as a subquery over named tables or other subqueries."""
    return f"({definition.format(**inputs)})"
