"""Quantities, materials, figures and lifetimes of the hand-built catalog, with values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from kitbase.plans import jobs
from kitbase.schemas import SCHEMAS
from tests import fixtures

# One material in the wrong case, one part that no line uses, and one without a material.
PARTS = [("p1", "Plastic"), ("p2", "Rubber"), ("pNone", "plastic"), ("p9", "Metal"), ("p3", None)]
FIGURE_SIZES = [("fig-1", 11), ("fig-2", 10), ("fig-3", None)]
# A retires twice, B within its first month, C before its release.
RETIREMENTS = [("A", dt.date(2022, 1, 1)), ("A", dt.date(2021, 3, 15)), ("A", None), ("B", dt.date(2020, 1, 31)),
               ("C", dt.date(2019, 12, 31)), ("D", dt.date(2020, 7, 1)), ("E", dt.date(2022, 1, 1)), ("Z", dt.date(2021, 1, 1))]


@pytest.fixture(scope="module")
def rows(spark, tmp_path_factory):
    tables = fixtures.frames(spark) | {
        "parts": spark.createDataFrame([(p, None, 1, m) for p, m in PARTS], SCHEMAS["parts"]),
        "minifigs": spark.createDataFrame([(f, None, n) for f, n in FIGURE_SIZES], SCHEMAS["minifigs"]),
        "set_retirements": spark.createDataFrame(RETIREMENTS, SCHEMAS["set_retirements"]),
    }
    folder = str(tmp_path_factory.mktemp("catalog"))
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return lambda job: {r[0]: tuple(r)[1:] for r in job(spark, folder).collect()}


def test_part_totals_sum_quantities_of_flagged_rows(rows):
    assert rows(jobs.part_totals) == {
        "A": (12, 4, pytest.approx(1 / 3)), "B": (4, 0, 0.0), "C": (8, 0, 0.0), "D": (0, 4, None), "F": (4, 0, 0.0),
        "G": (4, 0, 0.0), "Z": (4, 0, 0.0)}


def test_material_mix_counts_lines_of_other_known_materials(rows):
    assert rows(jobs.material_mix) == {
        "A": (3, 2, pytest.approx(2 / 3)), "B": (1, 0, 0.0), "C": (2, 0, 0.0), "F": (1, 1, 1.0), "G": (1, 0, 0.0),
        "Z": (1, 0, 0.0)}


def test_premium_figures_have_more_than_ten_parts(rows):
    assert rows(jobs.premium_figures) == {"A": (2, 1), "D": (1, 0), "Z": (1, 0)}


def test_spare_inflation_by_root_leaves_out_sets_without_a_root(rows):
    assert rows(jobs.spare_inflation_by_root) == {1: (2, 4, 8, 0.5), 2: (2, 4, 16, 0.25)}


def test_lifetimes_count_months_to_the_first_retirement(rows):
    assert rows(jobs.lifetime_by_licence) == {True: (3, pytest.approx(20 / 3)), False: (1, 24.0)}
