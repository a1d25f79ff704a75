"""Approximate aggregates stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from kitbase.operators import inventory
from kitbase.plans import jobs


def test_distinct_parts_within_five_percent(spark, data_root):
    d = f"{data_root}/sf0.01"
    c = jobs.Catalog(spark, d)
    lines = inventory.current_lines(c.latest(), c.t.inventory_parts.select("inventory_id", "part_num", "is_spare"))
    exact = {r.root_id: r.n for r in c.with_root(lines).groupBy("root_id").agg(
        F.countDistinct("part_num").alias("n")).collect()}
    approx = {r.root_id: r.distinct_parts for r in jobs.approx_distinct_parts_by_root(spark, d).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def test_score_quantiles_rank_within_tolerance(spark, data_root):
    d = f"{data_root}/sf0.01"
    scores = {}
    for r in jobs.set_complexity_score(spark, d).select("theme_id", "set_complexity_score").collect():
        scores.setdefault(r.theme_id, []).append(r.set_complexity_score)
    for r in jobs.approx_score_quantiles(spark, d).collect():
        values = sorted(scores[r.theme_id])
        assert r.n_sets == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in values
            rank = sum(1 for x in values if x <= v)
            target = math.ceil(q * len(values))
            assert abs(rank - target) <= max(1, 0.01 * len(values)) or values.index(v) + 1 <= target <= rank


def test_frequent_parts_are_exact_heavy_hitters(spark, data_root):
    d = f"{data_root}/sf0.01"
    c = jobs.Catalog(spark, d)
    lines = inventory.current_lines(c.latest(), c.t.inventory_parts.select("inventory_id", "part_num", "is_spare"))
    total = lines.count()
    counts = {r.part_num: r.n for r in lines.groupBy("part_num").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.part_num: r.est_lines for r in jobs.frequent_parts(spark, d).collect()}
    assert {p for p, n in counts.items() if n >= 0.01 * total} <= set(got)
    assert all(counts[p] >= 0.009 * total and abs(got[p] - counts[p]) <= 0.001 * total for p in got)
