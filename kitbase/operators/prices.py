"""Current price per set from community price observations.

The current-price row of a set is a merge of its observations: the newest
observation date wins, and among rows on that date the largest non-null retail
and resale values are kept; `n_observations` counts distinct observation rows.
The per-set summary is associative and commutative, so merging increments in
any order or grouping gives the same table, and an older observation arriving
late never displaces a newer one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OBSERVATION_COLUMNS = ("set_num", "observed_on", "original_rrp", "secondary_price")
PRICE_COLUMNS = ("set_num", "observed_on", "original_rrp", "secondary_price", "n_observations")


def distinct_observations(observations: DataFrame) -> DataFrame:
    return observations.select(*OBSERVATION_COLUMNS).dropDuplicates()


def summarize_observations(distinct_obs: DataFrame) -> DataFrame:
    """Per-set summary of distinct observations (the current-price row).

    `max(struct(date, value))` picks the newest date first and then the largest
    value on it; NULL values order below any value, so they lose to a number.
    """
    agg = distinct_obs.groupBy("set_num").agg(
        F.max("observed_on").alias("observed_on"),
        F.max(F.struct("observed_on", "original_rrp")).alias("_rrp"),
        F.max(F.struct("observed_on", "secondary_price")).alias("_sec"),
        F.count(F.lit(1)).alias("n_observations"),
    )
    return agg.select(
        "set_num", "observed_on",
        F.col("_rrp.original_rrp").alias("original_rrp"),
        F.col("_sec.secondary_price").alias("secondary_price"),
        "n_observations",
    )


def price_index(observations: DataFrame) -> DataFrame:
    """Current-price table computed from scratch over all observations."""
    return summarize_observations(distinct_observations(observations))


def set_price_history(observations: DataFrame) -> DataFrame:
    """Per set and month: the prices on the month's latest observation date, and the resale premium."""
    month = F.trunc("observed_on", "month")
    latest = observations.where(F.col("observed_on").isNotNull()).groupBy("set_num", month.alias("month")).agg(
        F.max("observed_on").alias("observed_on"),
        F.max(F.struct("observed_on", "original_rrp"))["original_rrp"].alias("original_rrp"),
        F.max(F.struct("observed_on", "secondary_price"))["secondary_price"].alias("secondary_price"))
    retail, resale = F.col("original_rrp"), F.col("secondary_price")
    return latest.withColumn("secondary_market_premium", F.when(retail > 0, (resale - retail) / retail))


def premium_around_retirement(history: DataFrame, flags: DataFrame, retired: DataFrame) -> DataFrame:
    """Mean resale premium by whole years since retirement, licensed and original sets apart.

    `retired` has one `retired_on` per set. The month of retirement starts year 0.
    """
    def months(c: str) -> F.Column:
        return F.year(c) * 12 + F.month(c)

    rows = history.where(F.col("secondary_market_premium").isNotNull()).join(flags, "set_num").join(retired, "set_num")
    years = F.floor((months("month") - months("retired_on")) / 12).cast("int")
    return rows.groupBy("ip_dependent", years.alias("years_since_retirement")).agg(
        F.countDistinct("set_num").alias("n_sets"), F.count(F.lit(1)).alias("n_observations"),
        F.avg("secondary_market_premium").alias("mean_premium"))


def _index_of_years(pairs: pd.DataFrame) -> pd.DataFrame:
    """Least-squares price level of each year from the summed log ratios of its year pairs."""
    years = sorted(set(pairs["year"]))
    links = pairs[pairs["previous"].notna()]
    level = dict.fromkeys(years, np.nan)
    if len(links):
        linked, grown = {int(links["previous"].min())}, True
        while grown:
            near = links[links["previous"].isin(linked) | links["year"].isin(linked)]
            grown = not (found := {int(y) for y in (*near["previous"], *near["year"])}) <= linked
            linked |= found
        order = {y: i for i, y in enumerate(sorted(linked))}
        system, target = np.zeros((len(order), len(order))), np.zeros(len(order))
        for row in links[links["year"].isin(linked)].itertuples():
            i, j = order[int(row.previous)], order[int(row.year)]
            system[[i, j], [i, j]] += row.n
            system[[i, j], [j, i]] -= row.n
            target[j] += row.log_ratio
            target[i] -= row.log_ratio
        # The base year is the first and stays at zero.
        solved = np.concatenate([[0.0], np.linalg.solve(system[1:, 1:], target[1:])])
        level.update({y: 100 * np.exp(solved[i]) for y, i in order.items()})
    out = pairs.groupby("year", as_index=False).agg(n_sets=("n_sets", "sum"), n_pairs=("n", "sum"))
    out["ip_dependent"], out["price_index"] = pairs["ip_dependent"].iloc[0], out["year"].map(level).astype(float)
    return out[["ip_dependent", "year", "n_sets", "n_pairs", "price_index"]]


def resale_price_index(history: DataFrame, flags: DataFrame) -> DataFrame:
    """Yearly resale price index from repeated prices of the same sets, 100 in the base year.

    Spark reduces all sets to one row per pair of years; only those few rows
    meet in the task that solves for the yearly levels.
    """
    priced = history.where(F.col("secondary_price") > 0).groupBy("set_num", F.year("month").alias("year")).agg(
        F.max_by("secondary_price", "month").alias("price"))
    by_year = Window.partitionBy("set_num").orderBy("year")
    steps = priced.select("set_num", "year", F.lag("year").over(by_year).alias("previous"),
                          (F.log("price") - F.log(F.lag("price").over(by_year))).alias("log_ratio"))
    pairs = steps.join(flags.select("set_num", "ip_dependent"), "set_num").groupBy("ip_dependent", "year", "previous").agg(
        F.count(F.lit(1)).alias("n_sets"), F.count("previous").alias("n"), F.sum("log_ratio").alias("log_ratio"))
    solved = pairs.groupBy("ip_dependent").applyInPandas(
        _index_of_years, "ip_dependent boolean, year int, n_sets long, n_pairs long, price_index double")
    return solved.withColumn("price_index", F.when(~F.isnan("price_index"), F.col("price_index")))


def premium_at_retirement(observations: DataFrame, retired: DataFrame) -> DataFrame:
    """Each retired set's last resale premium up to its retirement and the first one after it.

    `retired` has one `retired_on` per set. Rows of a set's day are summed up first, so a set with very many
    observations joins with one row a day, and the two sought days are extremes of a plain aggregate.
    """
    days = observations.groupBy("set_num", "observed_on").agg(F.max("original_rrp").alias("retail"), F.max("secondary_price").alias("resale"))
    priced = days.where((F.col("retail") > 0) & F.col("resale").isNotNull()).select(
        "set_num", F.struct("observed_on", ((F.col("resale") - F.col("retail")) / F.col("retail")).alias("premium")).alias("day"))
    early = F.col("day.observed_on") <= F.col("retired_on")
    found = priced.join(retired, "set_num").groupBy("set_num", "retired_on").agg(
        F.max(F.when(early, F.col("day"))).alias("before"), F.min(F.when(~early, F.col("day"))).alias("after"))
    return found.select("set_num", "retired_on", F.col("before.observed_on").alias("before_on"), F.col("before.premium").alias("premium_before"),
                        F.col("after.observed_on").alias("after_on"), F.col("after.premium").alias("premium_after"),
                        (F.col("after.premium") - F.col("before.premium")).alias("premium_change"))


def figure_premium(premium: DataFrame, brick_sets: DataFrame, latest: DataFrame, inventory_minifigs: DataFrame, minifigs: DataFrame) -> DataFrame:
    """Per figure: its priced sets, their mean resale premium, and how far that lies above what is usual for their themes.

    A set counts once for a figure, however often it holds it. Figures that `minifigs` lacks have no name.
    """
    priced = premium.select("set_num", "secondary_market_premium").join(brick_sets.where("theme_id is not null").select("set_num", "theme_id"), "set_num")
    usual = priced.groupBy("theme_id").agg(F.avg("secondary_market_premium").alias("usual"))
    lifts = priced.join(usual, "theme_id").select("set_num", "secondary_market_premium", (F.col("secondary_market_premium") - F.col("usual")).alias("lift"))
    uses = inventory_minifigs.select("inventory_id", "fig_num").join(latest, "inventory_id").select("fig_num", "set_num").distinct()
    figures = uses.join(lifts, "set_num").groupBy("fig_num").agg(
        F.count("*").alias("n_sets"), F.round(F.avg("secondary_market_premium"), 6).alias("mean_premium"), F.round(F.avg("lift"), 6).alias("mean_lift"))
    names = minifigs.groupBy("fig_num").agg(F.min("name").alias("name"))
    return figures.join(names, "fig_num", "left").select("fig_num", "name", "n_sets", "mean_premium", "mean_lift")
