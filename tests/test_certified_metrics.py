"""Certified metrics on the hand-built catalog, with values worked out by hand."""

from __future__ import annotations

import pytest

from kitbase.operators import hierarchy, inventory, metrics
from kitbase.plans import jobs
from tests import fixtures


# The tables that each job needs; it must run with only these present.
JOB_TABLES = {
    "latest_inventory": ("inventories",),
    "non_spare_counts": ("inventories", "inventory_parts"),
    "ip_dependency_flag": ("brick_sets", "themes"),
    "set_complexity_score": ("brick_sets", "inventories", "inventory_parts"),
    "figure_density": ("inventories", "inventory_parts", "inventory_minifigs"),
    "set_profile": ("brick_sets", "themes", "inventories", "inventory_parts", "inventory_minifigs"),
}


@pytest.fixture(scope="module")
def cat(spark, tmp_path_factory):
    frames = fixtures.frames(spark)
    out = {}
    for job, tables in JOB_TABLES.items():
        folder = str(tmp_path_factory.mktemp(job))
        for name in tables:
            frames[name].write.parquet(f"{folder}/{name}.parquet")
        out[job] = getattr(jobs, job)(spark, folder)
    return out


def as_dict(df, key, *cols):
    return {r[key]: tuple(r[c] for c in cols) for r in df.collect()}


def test_latest_inventory_keeps_ties_and_drops_old_versions(cat):
    got = sorted((r.set_num, r.inventory_id) for r in cat["latest_inventory"].collect())
    assert got == [("A", 11), ("B", 20), ("C", 30), ("C", 31), ("D", 40), ("F", 60), ("G", 70), ("Z", 80)]


def test_non_spare_counts_count_lines_not_quantities(cat):
    got = as_dict(cat["non_spare_counts"], "set_num", "non_spare_parts", "unique_colors")
    assert got == {"A": (3, 2), "B": (1, 1), "C": (2, 1), "F": (1, 0), "G": (1, 1), "Z": (1, 1)}


def test_ip_dependency_flag(cat):
    got = as_dict(cat["ip_dependency_flag"], "set_num", "ip_dependent")
    assert got == {"A": (True,), "B": (True,), "C": (False,), "D": (True,), "E": (False,)}


def test_set_complexity_score(cat):
    got = as_dict(cat["set_complexity_score"], "set_num", "non_spare_parts", "unique_colors", "avg_non_spare_parts_by_theme",
                  "set_complexity_score")
    assert got == {
        "A": (3, 2, 2.0, 3.1479),
        "B": (1, 1, 2.0, 0.8466),
        "C": (2, 1, 2.0, 1.6931),
        "F": (1, 0, 1.0, 1.0),
    }


def test_figure_density_includes_orphan_inventories(cat):
    got = as_dict(cat["figure_density"], "set_num", "total_figures", "figure_density")
    assert got == {"A": (2, 0.666667), "B": (0, 0.0), "C": (0, 0.0), "F": (0, 0.0), "G": (0, 0.0), "Z": (1, 1.0)}


def test_set_profile_holds_sets_with_all_three_metrics(cat):
    assert sorted(r.set_num for r in cat["set_profile"].collect()) == ["A", "B", "C"]


def test_adding_spares_and_superseded_inventories_changes_nothing(spark, cat):
    from kitbase.schemas import SCHEMAS

    extra_inv = spark.createDataFrame([(12, 1, "A"), (13, 0, "B")], SCHEMAS["inventories"])
    extra_lines = spark.createDataFrame(
        [(12, "p9", 9, 1, False), (11, "p8", 8, 1, True), (13, "p7", 7, 2, False)], SCHEMAS["inventory_parts"])
    f = fixtures.frames(spark)
    latest = inventory.latest_inventory(f["inventories"].unionByName(extra_inv))
    counts = inventory.non_spare_counts(inventory.colour_lines(latest, f["inventory_parts"].unionByName(extra_lines)))
    assert sorted(counts.collect()) == sorted(cat["non_spare_counts"].collect())


def test_ratio_to_theme_mean_averages_one_within_a_theme(cat):
    from pyspark.sql import functions as F

    scores = cat["set_complexity_score"]
    ratios = scores.groupBy("theme_id").agg(F.avg(F.col("non_spare_parts") / F.col("avg_non_spare_parts_by_theme")))
    for row in ratios.collect():
        assert row[1] == pytest.approx(1.0)


def test_hierarchy_with_cycles(spark):
    f = fixtures.frames(spark, with_cycles=True)
    walk = hierarchy.theme_walk(f["themes"])
    licensed = as_dict(hierarchy.licensed_themes(walk, (2, 5, 8)), "id", "is_licensed")
    assert sorted(k for k, (v,) in licensed.items() if v) == [2, 3, 4, 5, 6, 8, 9]
    assert len(licensed) == 11
    faults = as_dict(hierarchy.hierarchy_faults(walk), "id", "fault")
    assert faults == {7: ("self_parent",), 8: ("cycle",), 9: ("cycle",), 10: ("cycle",), 11: ("cycle",)}
    lineage = {r.id: (r.root_id, r.depth, list(r.path)) for r in hierarchy.theme_lineage(walk).collect()}
    assert lineage == {1: (1, 0, [1]), 2: (2, 0, [2]), 3: (2, 1, [2, 3]), 4: (2, 2, [2, 3, 4]), 5: (1, 1, [1, 5]),
                       6: (1, 2, [1, 5, 6])}


def test_dangling_parent_and_below_fault(spark):
    from kitbase.schemas import SCHEMAS

    themes = spark.createDataFrame(
        [(1, "root", None), (2, "lost", 999), (3, "below lost", 2), (4, "on loop", 5), (5, "on loop", 4),
         (6, "below loop", 4)], SCHEMAS["themes"])
    faults = as_dict(hierarchy.hierarchy_faults(hierarchy.theme_walk(themes)), "id", "fault")
    assert faults == {2: ("dangling_parent",), 3: ("below_fault",), 4: ("cycle",), 5: ("cycle",),
                      6: ("below_fault",)}


def test_top_complex_sets_breaks_ties_by_set_num(spark):
    from kitbase.schemas import SCHEMAS

    scores = spark.createDataFrame(
        [(f"S{i:02d}", 1, 1, 1, 1.0, float(i // 3)) for i in range(12)],
        "set_num string, theme_id bigint, non_spare_parts bigint, unique_colors bigint, "
        "avg_non_spare_parts_by_theme double, set_complexity_score double")
    sets = spark.createDataFrame([(f"S{i:02d}", None, 2020, 1, 1) for i in range(12)], SCHEMAS["brick_sets"])
    top = metrics.top_complex_sets(scores, sets, k=10).orderBy("rank").collect()
    assert [r.rank for r in top] == list(range(1, 11))
    assert [r.set_num for r in top][:4] == ["S09", "S10", "S11", "S06"]
