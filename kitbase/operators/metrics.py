"""The three certified metrics and the views built from them.

* ip_dependency_flag: does a set's theme trace to a licensed root?
* set_complexity_score: non-spare lines relative to the theme mean, weighted by colour diversity.
* figure_density: collectible figures per non-spare line.

Rounding is half up and happens last, on unrounded inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kitbase.operators import definitions


def ip_dependency_flag(brick_sets: DataFrame, licensed: DataFrame) -> DataFrame:
    """`(set_num, theme_id, ip_dependent)` for sets whose theme exists; `licensed` is `(id, is_licensed)`."""
    return definitions.run(definitions.IP_DEPENDENCY_FLAG, brick_sets=brick_sets, licensed=licensed)


def theme_average(counts: DataFrame, brick_sets: DataFrame) -> DataFrame:
    """Mean non-spare line count per direct theme, over sets that have lines."""
    themed = brick_sets.where(F.col("theme_id").isNotNull()).select("set_num", "theme_id")
    return counts.join(themed, "set_num").groupBy("theme_id").agg(
        F.count(F.lit(1)).alias("n_sets"), F.avg("non_spare_parts").alias("avg_non_spare_parts")
    )


def set_complexity_score(counts: DataFrame, brick_sets: DataFrame) -> DataFrame:
    """Theme-normalised complexity: lines / theme mean x (1 + ln(1 + colours)), 4 places."""
    return definitions.run(definitions.SET_COMPLEXITY_SCORE, counts=counts, brick_sets=brick_sets)


def figure_density(counts: DataFrame, figures: DataFrame) -> DataFrame:
    """Figures per non-spare line, 6 places; sets without non-spare lines are absent."""
    return definitions.run(definitions.FIGURE_DENSITY, counts=counts, figures=figures)


def set_profile(brick_sets: DataFrame, flags: DataFrame, scores: DataFrame, density: DataFrame) -> DataFrame:
    """The canonical per-set join of the set to all three certified metrics."""
    return (
        brick_sets.select("set_num", "name", "year")
        .join(flags.select("set_num", "ip_dependent"), "set_num")
        .join(scores.select("set_num", "set_complexity_score"), "set_num")
        .join(density.select("set_num", "figure_density"), "set_num")
    )


def top_complex_sets(scores: DataFrame, brick_sets: DataFrame, k: int = 10) -> DataFrame:
    """The `k` highest scores with the set name; ties by `set_num` ascending.

    orderBy + limit plans as a top-k (TakeOrderedAndProject): each partition
    keeps k rows, so no full sort or single-partition window is needed.
    """
    top = (
        scores.select("set_num", "theme_id", "set_complexity_score")
        .orderBy(F.col("set_complexity_score").desc(), F.col("set_num").asc())
        .limit(k)
    )
    named = top.join(brick_sets.select("set_num", "name"), "set_num", "left")
    # The rank is computed on the k surviving rows only.
    w = Window.orderBy(F.col("set_complexity_score").desc(), F.col("set_num").asc())
    return named.select(
        F.row_number().over(w).cast("int").alias("rank"), "set_num", "name", "theme_id", "set_complexity_score"
    )


def secondary_market_premium(current_prices: DataFrame) -> DataFrame:
    """(secondary - retail) / retail per set with a positive retail price and a resale price."""
    return current_prices.where(
        (F.col("original_rrp") > 0) & F.col("secondary_price").isNotNull()
    ).select(
        "set_num", "observed_on", "original_rrp", "secondary_price",
        ((F.col("secondary_price") - F.col("original_rrp")) / F.col("original_rrp")).alias("secondary_market_premium"),
    )


def complexity_by_quantity(per_colour: DataFrame, scores: DataFrame, cutoff: float) -> DataFrame:
    """The certified score beside the same formula on pieces instead of lines.

    `standing_changed` marks sets that only one of the two scores calls unusually complex.
    """
    pieces = per_colour.groupBy("set_num").agg(F.coalesce(F.sum("pieces"), F.lit(0)).alias("non_spare_quantity"))
    both = scores.select("set_num", "theme_id", "unique_colors", "set_complexity_score").join(pieces, "set_num")
    means = both.groupBy("theme_id").agg(F.avg("non_spare_quantity").alias("m"))
    score = F.round(F.try_divide(F.col("non_spare_quantity"), F.col("m")) * (1 + F.log(1 + F.col("unique_colors"))), 4)
    high = F.coalesce(F.col("quantity_score") > cutoff, F.lit(False))
    return both.join(means, "theme_id").withColumn("quantity_score", score).select(
        "set_num", "theme_id", "set_complexity_score", "non_spare_quantity", "quantity_score",
        ((F.col("set_complexity_score") > cutoff) != high).alias("standing_changed"))
