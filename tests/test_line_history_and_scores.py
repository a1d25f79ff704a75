"""Line history, scores kept through weekly batches, Cox regression, and premiums around retirement."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pytest

from kitbase.operators import cox, history, prices
from kitbase.operators.inventory import colour_lines, latest_inventory, non_spare_counts
from kitbase.schemas import SCHEMAS
from kitbase.sources.tables import Tables
from kitbase.streaming.score_store import ScoreStore


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables(spark, f"{data_root}/sf0.001")


def test_history_by_hand(spark):
    parts = spark.createDataFrame([(1, "a", None, 1, None)] * 2 + [(1, "b", 3, 1, False), (2, "a", 3, 1, False)], SCHEMAS["inventory_parts"])
    fed = [(4, 1, "a", None, 1, None), (4, 1, "a", None, 1, None), (6, 1, "a", None, 1, None), (6, 1, "b", 3, 1, False), (6, 3, "c", 3, 1, True)]
    rows = history.inventory_line_history(parts, spark.createDataFrame(
        fed, "batch_id int, inventory_id long, part_num string, color_id long, quantity int, is_spare boolean"))
    assert sorted((r.inventory_id, r.part_num, r.n_copies, r.from_batch, r.to_batch) for r in rows.collect() if r.from_batch is None) == [
        (1, "a", 2, None, 6), (1, "b", 1, None, 4), (2, "a", 1, None, None)]
    assert sorted((r.inventory_id, r.part_num, r.n_copies, r.from_batch, r.to_batch) for r in rows.collect() if r.from_batch) == [
        (1, "a", 1, 6, None), (1, "b", 1, 6, None), (3, "c", 1, 6, None)]


def _store(spark, root, tables):
    return ScoreStore(spark, root, tables.inventories, tables.brick_sets)


def _log_likelihood(beta, x, time, event):
    """Efron's partial likelihood as its definition states it."""
    total, score = 0.0, x @ beta
    for t in np.unique(time[event]):
        ended, at_risk = (time == t) & event, np.exp(score[time >= t]).sum()
        gone, d = np.exp(score[ended]).sum(), ended.sum()
        total += score[ended].sum() - sum(np.log(at_risk - j / d * gone) for j in range(d))
    return total


def test_cox_regression_is_at_the_maximum_of_the_likelihood(spark):
    rng = np.random.default_rng(7)
    x = np.column_stack((rng.integers(0, 2, 400), rng.normal(50, 10, 400)))
    time = np.minimum(rng.exponential(12 * np.exp(-0.7 * x[:, 0] - 0.02 * (x[:, 1] - 50))), 20).astype(int)
    event = (time < 20) & (rng.random(400) < 0.9)
    rows = spark.createDataFrame([(int(t), bool(e), int(a), float(b)) for t, e, (a, b) in zip(time, event, x)], "month int, event boolean, a int, b double")
    fit = cox.fit_cox(rows.repartition(3), ("a", "b"))
    assert (fit.n, fit.n_events) == (400, int(event.sum()))
    size, eye = np.array([1e-3, 1e-4]), np.eye(2)
    likelihood = lambda *moves: _log_likelihood(fit.coefficients + sum(m * size for m in moves), x, time, event)
    slope = np.array([(likelihood(e) - likelihood(-e)) / (2 * s) for e, s in zip(eye, size)])
    curve = np.array([[-(likelihood(a, b) - likelihood(a, -b) - likelihood(-a, b) + likelihood(-a, -b)) / (4 * s * t)
                       for b, t in zip(eye, size)] for a, s in zip(eye, size)])
    # A Newton step from here would move by less than a millionth.
    assert np.abs(np.linalg.solve(curve, slope)).max() < 1e-6
    assert np.allclose(np.sqrt(np.diag(np.linalg.inv(curve))), fit.errors, rtol=1e-4)


@pytest.mark.parametrize("rows", [
    [(1, True, 1), (2, True, 1), (3, True, 0), (4, True, 0)],   # the larger the coefficient, the better
    [(1, True, 1), (2, True, 1)],                               # no difference between sets
    [(1, False, 1), (2, False, 0)],                             # nothing ended
])
def test_cox_regression_without_a_maximum(spark, rows):
    fit = cox.fit_cox(spark.createDataFrame(rows, "month int, event boolean, a int"), ("a",))
    assert cox.hazard_ratios(fit, ("a",)) == [("a", None, None, None, len(rows), sum(e for _, e, _ in rows))]


def test_premium_at_retirement_by_hand(spark):
    day = lambda n: dt.date(2024, 1, n)
    seen = [("A", day(1), 100.0, 110.0), ("A", day(5), 100.0, None), ("A", day(5), None, 150.0), ("A", day(6), 0.0, 90.0),
            ("A", day(9), 100.0, 200.0), ("A", day(20), 100.0, 900.0), ("B", day(9), 10.0, 5.0), ("C", day(9), 10.0, None), ("D", day(1), 1.0, 1.0)]
    retired = spark.createDataFrame([("A", day(6)), ("B", day(9)), ("C", day(9))], "set_num string, retired_on date")
    rows = prices.premium_at_retirement(spark.createDataFrame(seen + seen[:3], SCHEMAS["set_prices"]), retired).orderBy("set_num").collect()
    assert [tuple(r) for r in rows] == [("A", day(6), day(5), 0.5, day(9), 1.0, 0.5), ("B", day(9), day(9), -0.5, None, None, None)]
