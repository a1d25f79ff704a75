"""Current bills of materials: latest inventories and the per-set line rollups built on them.

A set's current bill of materials is every inventory at its highest non-null
version (tied inventories all count). Line rollups count lines, not quantities,
and repeated lines count each time. Per-set aggregation always runs after a
map-side partial aggregate, so a set or part with a huge share of the lines
does not land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitbase.operators import definitions


def latest_inventory(inventories: DataFrame) -> DataFrame:
    """`(set_num, inventory_id)` for every inventory at its set's highest version, ties kept.

    Aggregate-and-join rather than a window: the max per set is a partial
    aggregate, and the join back is an equi-join on `set_num` that adaptive
    execution can split when one set is hot.
    """
    return definitions.run(definitions.LATEST_INVENTORY, inventories=inventories)


def current_lines(latest: DataFrame, inventory_parts: DataFrame, *, spares: str = "exclude") -> DataFrame:
    """Inventory lines on latest inventories, tagged with `set_num`.

    spares='exclude' keeps only `is_spare = false` (NULL is not false);
    spares='include' keeps every line.
    """
    lines = inventory_parts
    if spares == "exclude":
        lines = lines.where(F.col("is_spare") == F.lit(False))
    elif spares != "include":
        raise ValueError("spares must be 'exclude' or 'include'")
    return lines.repartition(definitions.tasks_for(inventory_parts), "inventory_id").join(latest, "inventory_id")


def colour_lines(latest: DataFrame, inventory_parts: DataFrame) -> DataFrame:
    """`(set_num, color_id, n, pieces)`: the current non-spare lines and their quantities per set and colour.

    Every certified line metric derives from these counts, which are far fewer
    than the lines.
    """
    return definitions.run(definitions.COLOUR_LINES, latest=latest, inventory_parts=inventory_parts,
                           tasks=definitions.tasks_for(inventory_parts))


def non_spare_counts(per_colour: DataFrame) -> DataFrame:
    """Non-spare lines and distinct non-null colours per set."""
    return definitions.run(definitions.NON_SPARE_COUNTS, colour_lines=per_colour)


def figure_counts(latest: DataFrame, inventory_minifigs: DataFrame) -> DataFrame:
    """Summed figure quantity per set over its latest inventories; 0 when it has none."""
    return definitions.run(definitions.FIGURE_COUNTS, latest=latest, inventory_minifigs=inventory_minifigs)


def part_totals(latest: DataFrame, inventory_parts: DataFrame) -> DataFrame:
    """Summed quantity with and without spares per set, and the inflation spares cause."""
    lines = current_lines(latest, inventory_parts.select("inventory_id", "quantity", "is_spare"), spares="include")
    totals = lines.groupBy("set_num").agg(
        F.coalesce(F.sum(F.when(F.col("is_spare") == F.lit(False), F.col("quantity"))), F.lit(0))
        .cast("bigint").alias("non_spare_quantity"),
        F.coalesce(F.sum(F.when(F.col("is_spare") == F.lit(True), F.col("quantity"))), F.lit(0))
        .cast("bigint").alias("spare_quantity"),
    )
    return totals.withColumn(
        "spare_inflation",
        F.when(F.col("non_spare_quantity") != 0, F.col("spare_quantity") / F.col("non_spare_quantity")),
    )


def transparent_ratio(per_colour: DataFrame, colors: DataFrame) -> DataFrame:
    """Share of a set's non-spare lines whose colour is transparent."""
    trans = colors.where(F.col("is_trans") == F.lit(True)).select(F.col("id").alias("color_id")).distinct()
    out = per_colour.join(trans.withColumn("trans", F.lit(True)), "color_id", "left").groupBy("set_num").agg(
        F.sum("n").alias("non_spare_parts"),
        F.coalesce(F.sum(F.when(F.col("trans"), F.col("n"))), F.lit(0)).alias("trans_lines"),
    )
    return out.withColumn("transparent_ratio", F.col("trans_lines") / F.col("non_spare_parts"))


def material_mix(latest: DataFrame, inventory_parts: DataFrame, parts: DataFrame) -> DataFrame:
    """Share of a set's non-spare lines made of a material other than plastic.

    Lines are reduced to counts per (set, part) before meeting the parts
    table, so a part used by a large share of all lines adds one row per set.
    """
    per_part = (
        current_lines(latest, inventory_parts.select("inventory_id", "part_num", "is_spare"))
        .groupBy("set_num", "part_num").agg(F.count(F.lit(1)).alias("n"))
    )
    non_plastic = (
        parts.where(F.col("part_material").isNotNull() & (F.col("part_material") != "Plastic"))
        .select("part_num").distinct().withColumn("np", F.lit(True))
    )
    out = per_part.join(non_plastic, "part_num", "left").groupBy("set_num").agg(
        F.sum("n").alias("non_spare_parts"),
        F.coalesce(F.sum(F.when(F.col("np"), F.col("n"))), F.lit(0)).alias("non_plastic_lines"),
    )
    return out.withColumn("non_plastic_share", F.col("non_plastic_lines") / F.col("non_spare_parts"))


def premium_figures(latest: DataFrame, inventory_minifigs: DataFrame, minifigs: DataFrame, min_parts: int = 10) -> DataFrame:
    """Per set: all figures, and those whose figure has more than `min_parts` parts."""
    detailed = (
        minifigs.where(F.col("num_parts") > min_parts).select("fig_num").distinct().withColumn("detailed", F.lit(True))
    )
    per_fig = (
        inventory_minifigs.select("inventory_id", "fig_num", "quantity")
        .join(latest, "inventory_id")
        .groupBy("set_num", "fig_num").agg(F.sum("quantity").alias("q"))
    )
    return per_fig.join(detailed, "fig_num", "left").groupBy("set_num").agg(
        F.coalesce(F.sum("q"), F.lit(0)).cast("bigint").alias("total_figures"),
        F.coalesce(F.sum(F.when(F.col("detailed"), F.col("q"))), F.lit(0)).cast("bigint").alias("premium_figures"),
    )


def exclusive_elements(lines: DataFrame) -> DataFrame:
    """Per set: its distinct elements (part and colour), and those that no other set has.

    An element of one set is counted for that set straight from its group, so
    nothing is joined back to the elements.
    """
    elements = lines.select("set_num", "part_num", "color_id").distinct()
    owners = elements.groupBy("part_num", "color_id").agg(F.count(F.lit(1)).alias("n"), F.min("set_num").alias("set_num"))
    exclusive = owners.where(F.col("n") == 1).groupBy("set_num").agg(F.count(F.lit(1)).alias("own"))
    n_elements = elements.groupBy("set_num").agg(F.count(F.lit(1)).alias("n_elements"))
    own = F.coalesce(F.col("own"), F.lit(0))
    return n_elements.join(exclusive, "set_num", "left").select(
        "set_num", "n_elements", own.alias("exclusive_elements"), (own / F.col("n_elements")).alias("exclusive_share"))


def element_availability(lines: DataFrame) -> DataFrame:
    """Per element: the sets that use it, how many of them are live, the last live one, and when the element was gone.

    Each line has its set's `retired_on`, null for a live set, so that elements needn't meet the retirements. A part that
    very many sets use is combined before the shuffle, as all columns are counts and extremes.
    """
    elements = lines.groupBy("set_num", "part_num", "color_id").agg(F.first("retired_on").alias("retired_on"))
    live = F.col("retired_on").isNull()
    return elements.groupBy("part_num", "color_id").agg(
        F.count(F.lit(1)).alias("n_sets"), F.count_if(live).alias("n_live_sets"), F.min(F.when(live, F.col("set_num"))).alias("live_set"),
        F.max("retired_on").alias("retired_on"),
    ).select("part_num", "color_id", "n_sets", "n_live_sets", F.when(F.col("n_live_sets") == 1, F.col("live_set")).alias("last_live_set"),
             F.when(F.col("n_live_sets") == 0, F.col("retired_on")).alias("gone_on"))
