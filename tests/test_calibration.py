"""Calibrated risks against pooling by hand, and their laws on the catalog."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from kitbase.operators.calibration import calibrated, fit_calibration
from kitbase.plans import jobs


def _pooled(rows):
    """Risk to calibrated risk: neighbours are pooled for as long as one falls below the one before."""
    pools = []
    for risk in sorted({r for r, _ in rows}):
        labels = [label for r, label in rows if r == risk]
        pools.append([sum(labels), len(labels), [risk]])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            total, n, risks = pools.pop()
            pools[-1] = [pools[-1][0] + total, pools[-1][1] + n, pools[-1][2] + risks]
    return {risk: total / n for total, n, risks in pools for risk in risks}


def test_calibration_equals_pooling_by_hand(spark):
    rng = random.Random(3)
    rows = [(flag, round(rng.random(), 2) / 3, 0) for flag in (True, False) for _ in range(300)]
    rows = [(flag, risk, int(rng.random() < 2 * risk)) for flag, risk, _ in rows]
    frame = spark.createDataFrame(rows, "flag boolean, risk double, label int").repartition(5)
    steps = fit_calibration(frame, "flag")
    want = {flag: _pooled([(r, label) for f, r, label in rows if f == flag]) for flag in (True, False)}
    for r in calibrated(frame, steps, "flag").collect():
        assert r.calibrated_risk == pytest.approx(want[r.flag][r.risk], abs=1e-9)

    others = spark.createDataFrame([(True, -1.0), (True, 0.10001), (True, 9.0), (None, 0.1)], "flag boolean, risk double")
    lowest, middle, highest, none = [r.calibrated_risk for r in calibrated(others, steps, "flag").orderBy(F.col("flag").isNull(), "risk").collect()]
    known = want[True]
    assert lowest == pytest.approx(known[min(known)]) and highest == pytest.approx(known[max(known)]) and none is None
    assert middle == pytest.approx(known[max(r for r in known if r <= 0.10001)])

    nothing = fit_calibration(frame.limit(0), "flag")
    assert [r.calibrated_risk for r in calibrated(others, nothing, "flag").collect()] == [None] * 4


def test_calibrated_risks_of_the_catalog(spark, data_root):
    rows = jobs.risk_calibration(spark, f"{data_root}/sf0.01").collect()
    assert rows
    for flag in (True, False):
        own = sorted((r.risk, r.calibrated_risk, r.label) for r in rows if r.ip_dependent == flag)
        assert all(a[1] <= b[1] for a, b in zip(own, own[1:]))
        assert sum(c for _, c, _ in own) == pytest.approx(sum(label for *_, label in own))
