"""Retirement risk: labels, features, a stratified split, an MLlib classifier, and survival curves.

Features come from the certified metrics and never include the raw part
count, theme names or the unbinned year. The classifier is a logistic
regression over the features plus their interactions with the licence flag,
so licensed and original sets get their own slopes in one model.
"""

from __future__ import annotations

import calendar
import datetime as dt
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import Bucketizer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kitbase.operators.explore import AGE_BANDS, OLDEST_BAND, age_bin_expr

NUMERIC_FEATURES = ("set_complexity_score", "figure_density", "transparent_ratio")
FLAG_FEATURE = "ip_dependent"
BIN_FEATURE = "age_bin"
FEATURES = (FLAG_FEATURE, *NUMERIC_FEATURES, BIN_FEATURE)
# Every value age_bin can take; NULL (unknown year) is a category of its own.
AGE_BIN_VALUES = ("unreleased", *[b[0] for b in AGE_BANDS], OLDEST_BAND[0], None)
SPLIT_SEED = 20250630
TRAIN_SHARE = 0.8


def retirement_dates(retirements: DataFrame) -> DataFrame:
    """Each set's earliest non-null retirement date."""
    return retirements.where(F.col("retired_on").isNotNull()).groupBy("set_num").agg(
        F.min("retired_on").alias("retired_on")
    )


def horizon_end(cutoff: dt.date, months: int) -> dt.date:
    """`cutoff` plus whole months; a month-end cutoff ends on a month end (2025-06-30 + 18 -> 2026-12-31)."""
    index = cutoff.year * 12 + cutoff.month - 1 + months
    year, month = divmod(index, 12)
    month += 1
    last = calendar.monthrange(year, month)[1]
    at_month_end = cutoff.day == calendar.monthrange(cutoff.year, cutoff.month)[1]
    return dt.date(year, month, last if at_month_end else min(cutoff.day, last))


def retirement_labels(brick_sets: DataFrame, retirements: DataFrame, cutoff: dt.date, horizon_months: int = 18) -> DataFrame:
    """Sets released by the cutoff year and live at the cutoff, labelled 1 if they retire within the horizon."""
    end = F.lit(horizon_end(cutoff, horizon_months))
    live = brick_sets.where(F.col("year").isNotNull() & (F.col("year") <= cutoff.year)).select("set_num")
    labelled = live.join(retirement_dates(retirements), "set_num", "left").where(
        F.col("retired_on").isNull() | (F.col("retired_on") > F.lit(cutoff))
    )
    return labelled.select(
        "set_num", "retired_on",
        F.when((F.col("retired_on") > F.lit(cutoff)) & (F.col("retired_on") <= end), 1).otherwise(0).alias("label"),
    )


def feature_base(profile: DataFrame, trans: DataFrame) -> DataFrame:
    """Per profiled set: release year, licence flag, certified score and density, transparent ratio.

    The year is kept only to bin ages and to select live sets; it is never a model input.
    """
    return profile.select("set_num", "year", FLAG_FEATURE, "set_complexity_score", "figure_density").join(
        trans.select("set_num", "transparent_ratio"), "set_num", "left"
    )


def with_age_bin(base: DataFrame, as_of_year: int) -> DataFrame:
    """The feature table: the base with the age band at `as_of_year` in place of the year."""
    age = (F.lit(int(as_of_year)) - F.col("year")).cast("int")
    return base.select("set_num", FLAG_FEATURE, *NUMERIC_FEATURES, age_bin_expr(age).alias(BIN_FEATURE))


def stratified_split(features: DataFrame, labels: DataFrame, seed: int = SPLIT_SEED, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Train/test assignment from a seeded hash of set_num alone.

    A uniform hash gives every stratum the same expected train share, and a
    set's side never changes with reruns, partitioning or added sets.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("set_num")), F.lit(1_000_000)) / F.lit(1_000_000.0)
    return features.select("set_num", FLAG_FEATURE).join(labels.select("set_num", "label"), "set_num").select(
        "set_num", FLAG_FEATURE, "label", F.when(u < train_share, "train").otherwise("test").alias("split")
    )


def _slot(value: str | None) -> str:
    return "age_unknown" if value is None else "age_" + "".join(ch if ch.isalnum() else "_" for ch in value)


def design_columns(with_flag: bool = True) -> list[tuple[str, str, str]]:
    """(column, SQL expression, source feature) for every model input column."""
    cols: list[tuple[str, str, str]] = []
    num = {c: f"coalesce(CAST({c} AS DOUBLE), 0.0)" for c in NUMERIC_FEATURES}
    ages = {
        _slot(v): (f"IF({BIN_FEATURE} IS NULL, 1.0, 0.0)" if v is None else f"IF({BIN_FEATURE} <=> '{v}', 1.0, 0.0)")
        for v in AGE_BIN_VALUES
    }
    flag = f"IF({FLAG_FEATURE}, 1.0, 0.0)"
    if with_flag:
        cols.append(("x_flag", flag, FLAG_FEATURE))
    for c, e in num.items():
        cols.append((f"x_{c}", e, c))
    for c, e in ages.items():
        cols.append((f"x_{c}", e, BIN_FEATURE))
    if with_flag:
        for c, e in num.items():
            cols.append((f"x_flag_{c}", f"{flag} * {e}", f"{FLAG_FEATURE}*{c}"))
        for c, e in ages.items():
            cols.append((f"x_flag_{c}", f"{flag} * {e}", f"{FLAG_FEATURE}*{BIN_FEATURE}"))
    return cols


def risk_pipeline(with_flag: bool = True, reg_param: float = 0.001, algorithm: str = "logistic",
                  seed: int = SPLIT_SEED) -> Pipeline:
    """Feature encoding and a classifier as one MLlib pipeline, saved and loaded as a unit.

    algorithm='logistic' (default) fits a logistic regression whose interaction
    terms give licensed and original sets their own slopes; 'random_forest'
    fits a seeded random forest on the same inputs.
    """
    cols = design_columns(with_flag)
    select = ", ".join(f"{expr} AS {name}" for name, expr, _ in cols)
    encode = SQLTransformer(statement=f"SELECT *, {select} FROM __THIS__")
    assemble = VectorAssembler(inputCols=[c for c, _, _ in cols], outputCol="features")
    if algorithm == "logistic":
        model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=100,
                                   tol=1e-5)
    elif algorithm == "random_forest":
        model = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=50, maxDepth=6, seed=seed)
    else:
        raise ValueError("algorithm must be 'logistic' or 'random_forest'")
    return Pipeline(stages=[encode, assemble, model])


def training_frame(features: DataFrame, split: DataFrame) -> DataFrame:
    return features.join(split.select("set_num", "label", "split"), "set_num")


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Adds `risk`, the model's probability of retirement (label 1)."""
    scored = model.transform(features)
    return scored.withColumn("risk", vector_to_array("probability")[1])


def _stratum(col: str = FLAG_FEATURE) -> F.Column:
    return F.when(F.col(col), "licensed").otherwise("original")


def _with_all_stratum(df: DataFrame) -> DataFrame:
    """Rows once under their licence stratum and once under 'all'."""
    return df.withColumn("stratum", F.explode(F.array(F.lit("all"), _stratum())))


def auc(scored: DataFrame, *group: str, slices: int = 200) -> DataFrame:
    """Area under the ROC curve per non-null group: the chance that a set with label 1 has the higher risk, ties half.

    Sets are counted per distinct risk. Risks are then cut at quantiles, so that
    the ordered pass runs inside many slices at once and only one total per slice
    is summed in order. Equal risks always share a slice, so cuts don't change the result.
    """
    cuts = scored.approxQuantile("risk", [i / slices for i in range(1, slices)], 0.1 / slices)
    splits = [-math.inf, *sorted({0.5, *cuts}), math.inf]
    per_risk = scored.groupBy(*group, "risk").agg(F.sum("label").alias("pos"), F.sum(1 - F.col("label")).alias("neg"))
    sliced = Bucketizer(splits=splits, inputCol="risk", outputCol="slice").transform(per_risk)
    earlier = Window.partitionBy(*group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    lower = Window.partitionBy(*group, "slice").orderBy("risk").rowsBetween(Window.unboundedPreceding, -1)
    before = sliced.groupBy(*group, "slice").agg(F.sum("neg").alias("n")).select(
        *group, "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("neg_before"))
    ranked = sliced.withColumn("neg_lower", F.coalesce(F.sum("neg").over(lower), F.lit(0))).join(before, [*group, "slice"])
    won = F.col("pos") * (F.col("neg_before") + F.col("neg_lower") + 0.5 * F.col("neg"))
    # Undefined (NULL) for a group without positives or without negatives.
    return ranked.groupBy(*group).agg(
        F.try_divide(F.sum(won), F.sum("pos").cast("double") * F.sum("neg")).alias("auc"))


def auc_by_stratum(scored: DataFrame) -> DataFrame:
    return auc(_with_all_stratum(scored), "stratum")


def confusion_by_stratum(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    pred = F.col("risk") >= threshold
    pos = F.col("label") == 1
    return _with_all_stratum(scored).groupBy("stratum").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(pred & pos).cast("bigint").alias("tp"),
        F.count_if(pred & ~pos).cast("bigint").alias("fp"),
        F.count_if(~pred & ~pos).cast("bigint").alias("tn"),
        F.count_if(~pred & pos).cast("bigint").alias("fn"),
    )


def training_metrics(split: DataFrame, scored_test: DataFrame) -> DataFrame:
    """(stratum, metric, value): test AUC and the split's train and test counts."""
    counts = _with_all_stratum(split).groupBy("stratum").agg(
        F.count_if(F.col("split") == "train").cast("double").alias("n_train"),
        F.count_if(F.col("split") == "test").cast("double").alias("n_test"),
    )
    wide = counts.join(auc_by_stratum(scored_test), "stratum", "left")
    return wide.unpivot("stratum", ["auc", "n_train", "n_test"], "metric", "value")


def feature_importance(model: PipelineModel, train: DataFrame, with_flag: bool = True) -> DataFrame:
    """Importance per input feature: |coefficient| x standard deviation of its column, summed over
    the feature's encodings and the interaction terms it takes part in; rank 1 is the largest.
    """
    cols = design_columns(with_flag)
    fitted = model.stages[-1]
    spark = train.sparkSession
    if hasattr(fitted, "featureImportances"):
        # Tree ensembles report their own non-negative per-column importances.
        weights = spark.createDataFrame(
            [(src, float(w)) for (_, _, src), w in zip(cols, fitted.featureImportances.toArray().tolist())],
            "source string, importance double")
        per_feature = weights.withColumn("feature", F.explode(F.split("source", r"\*"))).groupBy("feature").agg(
            F.sum("importance").alias("importance"))
        w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
        return per_feature.select("feature", "importance", F.row_number().over(w).cast("int").alias("rank"))
    coefs = fitted.coefficients.toArray().tolist()
    encoded = model.stages[0].transform(train)
    stds = encoded.agg(*[F.stddev_samp(c).alias(c) for c, _, _ in cols])
    weights = spark.createDataFrame(
        [(c, float(abs(w)), src) for (c, _, src), w in zip(cols, coefs)], "slot string, weight double, source string"
    )
    per_slot = stds.unpivot([], [c for c, _, _ in cols], "slot", "std").join(F.broadcast(weights), "slot")
    per_feature = per_slot.withColumn("feature", F.explode(F.split("source", r"\*"))).groupBy("feature").agg(
        F.sum(F.col("weight") * F.coalesce(F.col("std"), F.lit(0.0))).alias("importance")
    )
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return per_feature.select("feature", "importance", F.row_number().over(w).cast("int").alias("rank"))


def live_sets(base: DataFrame, retirements: DataFrame, as_of: dt.date) -> DataFrame:
    """Feature rows, binned at `as_of`, of sets released by `as_of` and not retired on or before it."""
    released = base.where(F.col("year").isNotNull() & (F.col("year") <= as_of.year))
    retired = retirement_dates(retirements).where(F.col("retired_on") <= F.lit(as_of)).select("set_num")
    return with_age_bin(released.join(retired, "set_num", "left_anti"), as_of.year)


def licensed_uplift(scored: DataFrame, factor: float = 1.3) -> DataFrame:
    """Scale risk of licensed sets by `factor`, capped at 1; original sets keep their risk."""
    return scored.select(
        "set_num", FLAG_FEATURE, "risk",
        F.when(F.col(FLAG_FEATURE), F.least(F.lit(1.0), F.col("risk") * factor)).otherwise(F.col("risk")).alias("adjusted_risk"),
    )


def top_at_risk(scored: DataFrame, k: int = 20) -> DataFrame:
    top = scored.select("set_num", FLAG_FEATURE, "risk").orderBy(F.col("risk").desc(), F.col("set_num").asc()).limit(k)
    w = Window.orderBy(F.col("risk").desc(), F.col("set_num").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "set_num", FLAG_FEATURE, "risk")


def months_since_release(date_col: F.Column, year_col: F.Column) -> F.Column:
    """Whole months from 1 January of the release year to the date."""
    return ((F.year(date_col) - year_col) * 12 + F.month(date_col) - 1).cast("int")


def lifetimes(sets_with_segment: DataFrame, retirements: DataFrame, censor_on: dt.date) -> DataFrame:
    """Per set: months to retirement (event) or to the censoring date, negatives dropped."""
    j = sets_with_segment.join(retirement_dates(retirements), "set_num", "left")
    event = F.col("retired_on").isNotNull() & (F.col("retired_on") <= F.lit(censor_on))
    end = F.when(event, F.col("retired_on")).otherwise(F.lit(censor_on))
    out = j.withColumn("event", event).withColumn("month", months_since_release(end, F.col("year")))
    return out.where(F.col("month") >= 0)


def kaplan_meier(times: DataFrame, *segment: str) -> DataFrame:
    """Kaplan-Meier survival per segment, one row per month with at least one event.

    Sets are first counted per (segment, month); the at-risk count and the
    running product run over those few rows per segment.
    """
    per_month = times.groupBy(*segment, "month").agg(
        F.count(F.lit(1)).alias("n_end"), F.count_if("event").cast("bigint").alias("n_retired")
    )
    seg = Window.partitionBy(*segment)
    before = seg.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    at_risk = per_month.withColumn(
        "n_at_risk", (F.sum("n_end").over(seg) - F.coalesce(F.sum("n_end").over(before), F.lit(0))).cast("bigint")
    ).where(F.col("n_retired") > 0)
    upto = seg.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return at_risk.select(
        *segment, "month", "n_at_risk", "n_retired",
        F.product(F.lit(1.0) - F.col("n_retired") / F.col("n_at_risk")).over(upto).alias("survival"),
    )


def lifetime_by_licence(flags_with_year: DataFrame, retirements: DataFrame) -> DataFrame:
    j = flags_with_year.where(F.col("year").isNotNull()).join(retirement_dates(retirements), "set_num")
    life = j.withColumn("lifetime_months", months_since_release(F.col("retired_on"), F.col("year")))
    return life.where(F.col("lifetime_months") >= 0).groupBy(FLAG_FEATURE).agg(
        F.count(F.lit(1)).alias("n_sets"), F.avg("lifetime_months").alias("mean_lifetime_months")
    )


def risk_report(scored: DataFrame, segments: DataFrame) -> DataFrame:
    """Set counts and mean risk rolled up over licence, collector and complexity, with subtotals."""
    j = scored.select("set_num", "risk").join(segments.select("set_num", FLAG_FEATURE, "collector", "complex_set"), "set_num")
    level = F.grouping(FLAG_FEATURE) + F.grouping("collector") + F.grouping("complex_set")
    return j.rollup(FLAG_FEATURE, "collector", "complex_set").agg(
        level.cast("int").alias("level"), F.count(F.lit(1)).alias("n_sets"), F.avg("risk").alias("mean_risk")
    )


def labelled_live_sets(base: DataFrame, retirements: DataFrame, as_of: dt.date, horizon_months: int) -> DataFrame:
    """The live sets at a date with their features, labelled 1 if they retire within the horizon."""
    end = F.lit(horizon_end(as_of, horizon_months))
    return live_sets(base, retirements, as_of).join(retirement_dates(retirements), "set_num", "left").withColumn(
        "label", F.coalesce((F.col("retired_on") <= end).cast("int"), F.lit(0))).drop("retired_on")


def backtest_summary(scored: DataFrame, scored_on: dt.date) -> DataFrame:
    """Per stratum: sets, those that retired, mean risk and AUC; a stratum without sets has zero counts."""
    strata = scored.sparkSession.createDataFrame([("all",), ("licensed",), ("original",)], "stratum string")
    counts = _with_all_stratum(scored).groupBy("stratum").agg(
        F.count(F.lit(1)).alias("n_sets"), F.sum("label").alias("n_retired"), F.avg("risk").alias("mean_risk"))
    return strata.join(counts, "stratum", "left").join(auc_by_stratum(scored), "stratum", "left").fillna(
        0, ["n_sets", "n_retired"]).select(F.lit(scored_on).alias("scored_on"), "stratum", "n_sets", "n_retired", "mean_risk", "auc")
