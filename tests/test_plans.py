"""Physical plans: pushed filters, pruned scans, no cartesian products, no Python in the path."""

from __future__ import annotations

import pytest

from kitbase.operators import inventory, metrics
from kitbase.plans import jobs
from kitbase.sources.tables import Tables

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables(spark, f"{data_root}/sf0.001")


def test_score_plan_pushes_the_spare_filter_and_prunes_columns(tables):
    latest = inventory.latest_inventory(tables.inventories)
    counts = inventory.non_spare_counts(inventory.colour_lines(latest, tables.inventory_parts))
    plan = plan_text(metrics.set_complexity_score(counts, tables.brick_sets))
    assert "EqualTo(is_spare,true)" in plan or "EqualTo(is_spare,false)" in plan
    assert "ReadSchema: struct<inventory_id:bigint,color_id:bigint,is_spare:boolean>" in plan
    assert "part_num" not in plan.split("inventory_parts.parquet")[0].splitlines()[-1]
    for op in FORBIDDEN:
        assert op not in plan


@pytest.mark.parametrize("job", ["set_segments", "collector_share_by_root", "frequent_parts", "key_violations",
                                 "recording_session_summary", "event_bookmarks", "feed_batch_report",
                                 "licensed_vs_original", "redact_events"])
def test_job_plans_have_no_cartesian_product_or_python(spark, data_root, job):
    plan = plan_text(getattr(jobs, job)(spark, f"{data_root}/sf0.001"))
    for op in FORBIDDEN:
        assert op not in plan, op
