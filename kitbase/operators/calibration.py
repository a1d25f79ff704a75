"""Risks turned into probabilities that match how many sets really retired.

Isotonic regression finds the never-falling numbers closest to the labels: where a higher risk was followed by fewer
retirements, neighbouring risks are pooled. The result is a few steps, each the lowest or highest risk of a pool.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = "array<struct<risk: double, calibrated: double>>"


def fit_calibration(scored: DataFrame, group: str) -> DataFrame:
    """`(group, steps)` from the risk and the 0 or 1 label of each row, fitted apart for each value of a boolean column."""
    per_risk = scored.groupBy(group, "risk").agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
    fitted = []
    for value in (False, True):
        rows = per_risk.where(F.col(group) == value)
        if not rows.isEmpty():
            model = IsotonicRegression(featuresCol="risk", labelCol="label", weightCol="weight").fit(rows)
            fitted.append((value, list(zip(model.boundaries.toArray().tolist(), model.predictions.toArray().tolist()))))
    return scored.sparkSession.createDataFrame(fitted, f"{group} boolean, steps {STEPS}")


def calibrated(scored: DataFrame, calibration: DataFrame, group: str) -> DataFrame:
    """Adds `calibrated_risk`: that of the nearest fitted risk at or below the row's own, or else of the lowest one.

    It is NULL for a group that nothing was fitted for.
    """
    # The fit may round a boundary up by its last digit.
    below = F.filter("steps", lambda step: step["risk"] <= F.col("risk") * (1 + 1e-14))
    step = F.coalesce(F.try_element_at(below, F.lit(-1)), F.try_element_at("steps", F.lit(1)))
    return scored.join(F.broadcast(calibration), group, "left").withColumn("calibrated_risk", step["calibrated"]).drop("steps")
