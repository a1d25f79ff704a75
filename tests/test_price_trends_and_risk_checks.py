"""The resale index against a direct least-squares fit, and jobs that compare or publish risk models."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from kitbase.operators import prices
from kitbase.plans import jobs
from kitbase.schemas import CATALOG_TABLES, SCHEMAS


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return f"{data_root}/sf0.01"


def test_resale_index_is_the_least_squares_fit(spark):
    # Made-up yearly prices: A to C link 2018 to 2021, D only 2030 and 2031, E has one year, F no price.
    paid = {"A": {2018: 10.0, 2019: 12.0, 2021: 18.0}, "B": {2019: 5.0, 2020: 4.0, 2021: 9.0}, "C": {2018: 7.0, 2020: 9.0},
            "D": {2030: 1.0, 2031: 2.0}, "E": {2018: 3.0}, "F": {2018: None}}
    rows = [(s, dt.date(y, 5, 1), 10.0, p) for s, years in paid.items() for y, p in years.items()]
    rows += [("A", dt.date(2018, 3, 1), 10.0, 99.0), ("A", dt.date(2018, 7, 1), 10.0, 0.0)]
    flags = spark.createDataFrame([(s, True) for s in paid], "set_num string, ip_dependent boolean")
    history = prices.set_price_history(spark.createDataFrame(rows, SCHEMAS["set_prices"]))
    got = {r.year: r for r in prices.resale_price_index(history, flags).collect()}

    pairs = [("A", 2018, 2019), ("A", 2019, 2021), ("B", 2019, 2020), ("B", 2020, 2021), ("C", 2018, 2020)]
    design = np.array([[(y == b) - (y == a) for y in (2019, 2020, 2021)] for _, a, b in pairs], float)
    ratios = [np.log(paid[s][b] / paid[s][a]) for s, a, b in pairs]
    fit = np.linalg.lstsq(design, ratios, rcond=None)[0]
    assert [got[y].price_index for y in (2018, 2019, 2020, 2021)] == pytest.approx([100, *(100 * np.exp(fit))])
    assert got[2030].price_index is None and got[2031].price_index is None
    assert {y: (r.n_sets, r.n_pairs) for y, r in got.items()} == {
        2018: (3, 0), 2019: (2, 1), 2020: (2, 2), 2021: (2, 2), 2030: (1, 0), 2031: (1, 1)}


def test_index_without_any_pair_is_unknown(spark):
    history = prices.set_price_history(
        spark.createDataFrame([("A", dt.date(2020, 1, 1), 1.0, 2.0)], SCHEMAS["set_prices"]))
    flags = spark.createDataFrame([("A", False)], "set_num string, ip_dependent boolean")
    assert [tuple(r) for r in prices.resale_price_index(history, flags).collect()] == [(False, 2020, 1, 0, None)]


def test_backtest_strata_add_up(spark, tables_dir):
    got = {(r.scored_on, r.stratum): r for r in jobs.retirement_risk_backtest(spark, tables_dir).collect()}
    assert len(got) == 6
    for day in jobs.BACKTEST_DATES:
        for c in ("n_sets", "n_retired"):
            assert got[day, "all"][c] == got[day, "licensed"][c] + got[day, "original"][c]


def test_segment_models_cover_the_split(spark, tables_dir):
    got = jobs.retirement_risk_by_segment(spark, tables_dir).collect()
    assert sum(r.n_sets for r in got) == jobs.stratified_split(spark, tables_dir).count()
    assert all(r.auc_own is None or 0 <= r.auc_own <= 1 for r in got)
    assert all(r.auc_own is None for r in got if r.auc_pooled is None)


def test_platform_is_replaced_by_a_second_build(spark, tables_dir, data_root):
    jobs.risk_platform_build(spark, f"{data_root}/sf0.001", schema="kitbase_platform")
    got = {r.object_name: (r.object_type, r.n_rows) for r in
           jobs.risk_platform_build(spark, tables_dir, schema="kitbase_platform").collect()}
    assert len(got) == 15 and sum(kind == "VIEW" for kind, _ in got.values()) == 3
    for name in CATALOG_TABLES:
        assert got[name] == ("TABLE", spark.read.parquet(f"{tables_dir}/{name}.parquet").count())
