"""Exploratory aggregates over the catalog and its certified metrics.

Totals used for shares come from scalar subqueries (`DataFrame.scalar()`), which
Spark evaluates once and inlines as a constant, so no cross join or
single-partition window over all groups is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sets_per_year(brick_sets: DataFrame) -> DataFrame:
    """Releases per year; NULL year forms its own row."""
    return brick_sets.groupBy("year").agg(F.count(F.lit(1)).alias("n_sets"))


def licensed_vs_original(flags: DataFrame) -> DataFrame:
    """Set count and share of all flagged sets, per licence status."""
    per_status = flags.groupBy("ip_dependent").agg(F.count(F.lit(1)).alias("n_sets"))
    # The total comes from the grouped rows, so the subquery shares the aggregate's exchange.
    total = per_status.agg(F.sum("n_sets")).scalar()
    return per_status.withColumn("share", F.col("n_sets") / total)


def complexity_histogram(scores: DataFrame, lo: float = 0.0, hi: float = 5.0, bins: int = 10) -> DataFrame:
    """Fixed-width buckets of the score: 0 below `lo`, 1..bins inside, bins+1 at or above `hi`.

    Every bucket appears, empty ones with 0; the bucket frame is a generated
    range of bins+2 rows.
    """
    width = (hi - lo) / bins
    s = F.col("set_complexity_score")
    bucket = (
        F.when(s < lo, F.lit(0))
        .when(s >= hi, F.lit(bins + 1))
        .otherwise(F.least(F.floor((s - lo) / width).cast("int") + 1, F.lit(bins)))
    )
    counts = scores.where(s.isNotNull()).groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    spark = scores.sparkSession
    frame = spark.range(0, bins + 2).select(F.col("id").cast("int").alias("bucket"))
    b = F.col("bucket")
    return F.broadcast(frame).join(counts, "bucket", "left").select(
        b.alias("bucket"),
        F.when(b > 0, F.lit(lo) + (b - 1) * width).cast("double").alias("lower"),
        F.when(b <= bins, F.lit(lo) + b * width).cast("double").alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_sets"),
    )


# Age bands for modelling, as (label, lowest age, highest age) with inclusive ends.
AGE_BANDS = (("0-2", 0, 2), ("3-5", 3, 5), ("6-10", 6, 10), ("11-20", 11, 20))
OLDEST_BAND = ("21+", 21)


def age_bin_expr(age: F.Column) -> F.Column:
    expr = F.when(age < 0, F.lit("unreleased"))
    for label, low, high in AGE_BANDS:
        expr = expr.when(age.between(low, high), F.lit(label))
    return expr.when(age >= OLDEST_BAND[1], F.lit(OLDEST_BAND[0]))


def age_bins(brick_sets: DataFrame, as_of_year: int) -> DataFrame:
    """Each set's age at `as_of_year` and its band; NULL year gives NULL age and band."""
    age = (F.lit(int(as_of_year)) - F.col("year")).cast("int")
    return brick_sets.select("set_num", "year", age.alias("age"), age_bin_expr(age).alias("age_bin"))


def retirement_candidates(brick_sets: DataFrame, inventories: DataFrame, as_of_year: int, min_age: int = 3) -> DataFrame:
    """Sets older than `min_age` years with no inventory above version 1."""
    updated = inventories.where(F.col("version") > 1).select("set_num").distinct()
    old = brick_sets.where(F.col("year").isNotNull() & ((F.lit(int(as_of_year)) - F.col("year")) > min_age))
    return old.join(updated, "set_num", "left_anti").select("set_num", "year", "theme_id")


# Segment cutoffs on the published values: unusually complex, collector item, transparent-heavy.
COMPLEX_CUTOFF = 1.5
COLLECTOR_CUTOFF = 0.05
TRANSPARENT_CUTOFF = 0.25


def segment_flags(per_set: DataFrame, complex_cutoff: float = COMPLEX_CUTOFF,
                  collector_cutoff: float = COLLECTOR_CUTOFF, trans_cutoff: float = TRANSPARENT_CUTOFF) -> DataFrame:
    """Segment flags from a frame carrying the score, density and transparent ratio of each set."""
    return per_set.select(
        "set_num", "ip_dependent",
        (F.col("set_complexity_score") > complex_cutoff).alias("complex_set"),
        (F.col("figure_density") > collector_cutoff).alias("collector"),
        F.coalesce(F.col("transparent_ratio") > trans_cutoff, F.lit(False)).alias("transparent_heavy"),
    )


def set_segments(profile: DataFrame, trans: DataFrame, complex_cutoff: float = COMPLEX_CUTOFF,
                 collector_cutoff: float = COLLECTOR_CUTOFF, trans_cutoff: float = TRANSPARENT_CUTOFF) -> DataFrame:
    """Flags per profiled set: complex, collector and transparent-heavy, all strict comparisons."""
    per_set = profile.join(trans.select("set_num", "transparent_ratio"), "set_num", "left")
    return segment_flags(per_set, complex_cutoff, collector_cutoff, trans_cutoff)


def approx_distinct_parts_by_root(lines_with_root: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct `part_num` per root; the sketch merges map-side."""
    return lines_with_root.groupBy("root_id").agg(
        F.approx_count_distinct("part_num", rsd).cast("double").alias("distinct_parts")
    )


def approx_score_quantiles(scores: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per theme: exact set count, approximate median and 90th percentile of the score."""
    q = F.percentile_approx("set_complexity_score", [0.5, 0.9], accuracy)
    return scores.groupBy("theme_id").agg(F.count(F.lit(1)).alias("n_sets"), q.alias("q")).select(
        "theme_id", "n_sets", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def frequent_parts(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Parts used by at least `min_share` of all lines, with exact line counts.

    Counting per part is a partial aggregate (a hot part is one map-side
    counter per task), and the total is a scalar subquery.
    """
    per_part = lines.groupBy("part_num").agg(F.count(F.lit(1)).cast("double").alias("est_lines"))
    # The total comes from the per-part counts, so the subquery shares their exchange.
    total = per_part.agg(F.sum("est_lines")).scalar()
    return per_part.where(F.col("est_lines") >= F.lit(min_share) * total).select(
        "part_num", "est_lines", (F.col("est_lines") / total).alias("share")
    )


def spare_inflation_by_root(totals_with_root: DataFrame) -> DataFrame:
    """Spare and non-spare quantity summed per root theme, and their ratio."""
    out = totals_with_root.groupBy("root_id").agg(
        F.count(F.lit(1)).alias("n_sets"),
        F.sum("spare_quantity").cast("bigint").alias("spare_quantity"),
        F.sum("non_spare_quantity").cast("bigint").alias("non_spare_quantity"),
    )
    return out.withColumn(
        "spare_inflation",
        F.when(F.col("non_spare_quantity") != 0, F.col("spare_quantity") / F.col("non_spare_quantity")),
    )


def _count_true(c: str) -> F.Column:
    return F.count_if(F.col(c)).cast("bigint")


def collector_share_by_root(segments_with_root: DataFrame) -> DataFrame:
    """Per root theme: sets, collector, complex and licensed counts, and the collector share."""
    return segments_with_root.groupBy("root_id").agg(
        F.count(F.lit(1)).alias("n_sets"),
        _count_true("collector").alias("n_collector"),
        _count_true("complex_set").alias("n_complex"),
        _count_true("ip_dependent").alias("n_licensed"),
    ).withColumn("collector_share", F.col("n_collector") / F.col("n_sets"))


def complexity_trend_by_year(profile: DataFrame) -> DataFrame:
    """Mean score and figure density by release year, licensed and original apart."""
    return profile.groupBy("year", "ip_dependent").agg(
        F.count(F.lit(1)).alias("n_sets"),
        F.avg("set_complexity_score").alias("mean_score"),
        F.avg("figure_density").alias("mean_density"),
    )


def premium_summary(premium: DataFrame, *keys: str) -> DataFrame:
    """Mean resale premium and underperformer share per group."""
    return premium.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_sets"),
        F.avg("secondary_market_premium").alias("mean_premium"),
        F.avg(F.when(F.col("secondary_market_premium") < 0, 1.0).otherwise(0.0)).alias("underperformer_share"),
    )


def theme_complexity_drift(profile_with_root: DataFrame) -> DataFrame:
    """Per root theme and release year: profiled sets and their mean certified score and density."""
    return profile_with_root.groupBy("root_id", "year").agg(
        F.count(F.lit(1)).alias("n_sets"),
        F.avg("set_complexity_score").alias("mean_score"),
        F.avg("figure_density").alias("mean_density"),
    )


def part_color_popularity(lines: DataFrame) -> DataFrame:
    """Per (part, colour) of current non-spare lines: line count and number of distinct sets using it.

    Lines are first counted per (part, colour, set), a partial aggregate, so a
    part used by a large share of all lines is combined map-side; the second
    step sees at most one row per set for each pair.
    """
    per_set = lines.groupBy("part_num", "color_id", "set_num").agg(F.count(F.lit(1)).alias("n"))
    return per_set.groupBy("part_num", "color_id").agg(
        F.sum("n").alias("n_lines"), F.count(F.lit(1)).alias("n_sets")
    )
