"""Retirement-risk workflow: labels, split stability, model laws, evaluation, survival and report."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kitbase.operators import risk
from kitbase.plans import jobs
from kitbase.schemas import SCHEMAS


@pytest.fixture(scope="module")
def run(spark, data_root):
    return jobs.RiskRun(spark, f"{data_root}/sf0.01")


def test_labels_follow_cutoff_and_horizon(spark):
    d = dt.date
    sets = spark.createDataFrame([(s, None, y, 1, 1) for s, y in
                                  [("a", 2020), ("b", 2020), ("c", 2020), ("d", 2026), ("e", None), ("f", 2021)]],
                                 SCHEMAS["brick_sets"])
    ret = spark.createDataFrame([("a", d(2025, 6, 30)), ("b", d(2025, 7, 1)), ("b", d(2027, 1, 1)),
                                 ("c", d(2027, 1, 1)), ("c", None), ("f", d(2026, 12, 31))], SCHEMAS["set_retirements"])
    got = {r.set_num: (r.retired_on, r.label) for r in risk.retirement_labels(sets, ret, d(2025, 6, 30), 18).collect()}
    assert got == {"b": (d(2025, 7, 1), 1), "c": (d(2027, 1, 1), 0), "f": (d(2026, 12, 31), 1)}


def test_split_is_stable_under_added_sets_and_repartitioning(spark, run):
    base = run.split
    more = run.features.unionByName(run.features.limit(0))
    again = risk.stratified_split(more.repartition(7), run.labels.repartition(3))
    a = {r.set_num: r.split for r in base.collect()}
    b = {r.set_num: r.split for r in again.collect()}
    assert a == b
    fewer = risk.stratified_split(run.features.where(F.col("set_num") > "5"), run.labels)
    assert all(a[r.set_num] == r.split for r in fewer.collect())


def test_train_share_per_stratum(run):
    for r in run.split.groupBy("ip_dependent").agg(
            F.count(F.lit(1)).alias("n"), F.avg((F.col("split") == "train").cast("double")).alias("share")).collect():
        if r.n >= 500:
            assert abs(r.share - 0.8) <= (0.03 if r.n >= 5000 else 0.06)


def test_evaluation_counts_add_up(run):
    scored = run.scored_test()
    conf = {r.stratum: r for r in risk.confusion_by_stratum(scored).collect()}
    for r in conf.values():
        assert r.tp + r.fp + r.tn + r.fn == r.n
    for k in ("n", "tp", "fp", "tn", "fn"):
        assert getattr(conf["all"], k) == getattr(conf["licensed"], k) + getattr(conf["original"], k)
    assert conf["all"].n == run.split.where("split = 'test'").count()


def test_auc_matches_pairwise_definition(spark):
    rows = [(0.1, 0, True), (0.4, 1, True), (0.35, 0, False), (0.8, 1, False), (0.4, 0, True), (0.9, 1, True)]
    # Risks much closer than any fixed step still differ.
    rows += [(0.3 + i * 1e-12, i % 3 % 2, True) for i in range(400)]
    df = spark.createDataFrame(rows, "risk double, label int, ip_dependent boolean")
    got = {r.stratum: r.auc for r in risk.auc_by_stratum(df).collect()}
    pos = [s for s, lab, _ in rows if lab == 1]
    neg = [s for s, lab, _ in rows if lab == 0]
    pairs = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert got["all"] == pytest.approx(pairs / (len(pos) * len(neg)))


def test_scoring_uplift_top_and_report(spark, run):
    scored = run.scored_live()
    assert scored.where((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0
    top = risk.top_at_risk(scored, 20).orderBy("rank").collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    assert all(a.risk >= b.risk for a, b in zip(top, top[1:]))
    up = risk.licensed_uplift(scored, 1.3)
    assert up.where(F.col("adjusted_risk") < F.col("risk")).count() == 0
    assert up.where(~F.col("ip_dependent") & (F.col("adjusted_risk") != F.col("risk"))).count() == 0
    report = risk.risk_report(scored, run.c.segments())
    levels = {r.level: r for r in report.where("level = 3").collect()}
    assert levels[3].n_sets == scored.join(run.c.segments().select("set_num"), "set_num").count()


def test_a_saved_model_scores_without_a_fit(spark, data_root, run, monkeypatch):
    run.model()
    monkeypatch.setattr(risk, "risk_pipeline", None)
    again = jobs.retirement_risk_scoring(spark, f"{data_root}/sf0.01", model_path=f"{run.out}/model")
    assert sorted(again.collect()) == sorted(run.scored_live().collect())


def test_kaplan_meier_matches_hand_computation(spark):
    times = spark.createDataFrame(
        [("a", 3, True), ("a", 3, True), ("a", 5, False), ("a", 7, True), ("a", 9, False), ("b", 1, True)],
        "seg string, month int, event boolean")
    got = {(r.seg, r.month): (r.n_at_risk, r.n_retired, r.survival) for r in risk.kaplan_meier(times, "seg").collect()}
    assert got[("a", 3)][:2] == (5, 2) and got[("a", 3)][2] == pytest.approx(3 / 5)
    assert got[("a", 7)][:2] == (2, 1) and got[("a", 7)][2] == pytest.approx(3 / 5 * 1 / 2)
    assert got[("b", 1)] == (1, 1, 0.0)
    assert set(got) == {("a", 3), ("a", 7), ("b", 1)}


def test_survival_never_rises(spark, data_root):
    curve = jobs.survival_by_segment(spark, f"{data_root}/sf0.01").orderBy("ip_dependent", "month").collect()
    by = {}
    for r in curve:
        by.setdefault(r.ip_dependent, []).append(r.survival)
    for values in by.values():
        assert all(b <= a + 1e-12 for a, b in zip(values, values[1:]))
        assert all(0.0 <= v <= 1.0 for v in values)


@pytest.mark.slow
def test_model_laws_on_the_larger_tables(spark, data_root):
    big = jobs.RiskRun(spark, f"{data_root}/sf0.1")
    metrics_ = {(r.stratum, r.metric): r.value for r in
                risk.training_metrics(big.split, big.scored_test()).collect()}
    assert metrics_[("all", "n_train")] + metrics_[("all", "n_test")] >= 5000
    assert metrics_[("all", "auc")] > 0.6
    ranks = {r.feature: r.rank for r in risk.feature_importance(big.model(), big.train_rows()).collect()}
    assert set(ranks) == set(risk.FEATURES)
    assert ranks["ip_dependent"] <= 3
    assert metrics_[("licensed", "auc")] is not None


def test_random_forest_option(spark, data_root):
    forest = jobs.RiskRun(spark, f"{data_root}/sf0.01", algorithm="random_forest")
    ranks = {r.feature: (r.importance, r.rank) for r in risk.feature_importance(forest.model(), forest.train_rows()).collect()}
    assert set(ranks) == set(risk.FEATURES)
    assert all(v >= 0 for v, _ in ranks.values())
    scored = forest.scored_live()
    assert scored.where((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0
