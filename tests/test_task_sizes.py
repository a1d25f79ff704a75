"""Work on inventory lines is dealt into more tasks as the table grows; rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from kitbase.operators import definitions, history, inventory, quality, silver
from kitbase.schemas import SCHEMAS
from kitbase.streaming import score_store


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _tasks(df, key: str) -> set[str]:
    return set(re.findall(rf"hashpartitioning\({key}#\d+L?, (\d+)\), REPARTITION_BY_NUM", _plan(df)))


@pytest.fixture
def tables(spark, monkeypatch):
    monkeypatch.setattr(definitions, "LINES_PER_TASK", 10)
    lines = spark.range(1230).selectExpr("id % 50 AS inventory_id", "'p' AS part_num", "id % 7 AS color_id", "1 AS quantity", "false AS is_spare")
    return lines, spark.range(50).selectExpr("id", "1 AS version", "concat('s', id) AS set_num")


def test_lines_by_colour(tables):
    lines, inventories = tables
    counts = inventory.colour_lines(inventory.latest_inventory(inventories), lines)
    assert _tasks(counts, "inventory_id") == _tasks(counts, "set_num") == {"123"}


def test_current_lines(tables):
    lines, inventories = tables
    assert _tasks(inventory.current_lines(inventory.latest_inventory(inventories), lines), "inventory_id") == {"123"}


def test_start_of_a_score_store(spark, tables, tmp_path, monkeypatch):
    lines, inventories = tables
    counted, by_colour = [], score_store._by_colour
    monkeypatch.setattr(score_store, "_by_colour", lambda df: counted.append(df) or by_colour(df))
    sets = spark.createDataFrame([("s1", 1)], "set_num string, theme_id long")
    score_store.ScoreStore(spark, str(tmp_path / "store"), inventories, sets).start(lines)
    assert _tasks(counted[0], "inventory_id") == {"123"}


def test_references_are_counted_before_they_meet_their_targets(tables):
    lines, inventories = tables
    orphans = quality.orphan_references(lines, "inventory_parts", "inventory_id", inventories.where("id < 40"), "id")
    assert "LeftAnti" not in _plan(orphans)
    row = orphans.first()
    assert (row.bad_rows, row.bad_keys) == (240, 10)


def test_line_history_deals_lines_out_once(spark, tables):
    lines, _ = tables
    valid = spark.createDataFrame([(1, 7, "q", 1, 1, False)], "batch_id int, inventory_id long, part_num string, color_id long, quantity int, is_spare boolean")
    kept = history.inventory_line_history(lines, valid)
    assert _tasks(kept, "inventory_id") == {"123"}
    assert not re.search(r"hashpartitioning\(inventory_id#\d+L?, [a-z]", _plan(kept))


def test_elements_carry_their_sets_retirement(spark):
    day = dt.date(2020, 1, 1)
    lines = spark.createDataFrame([("s1", "p", 1, day), ("s1", "p", 1, day), ("s2", "p", 1, None), ("s1", "q", None, day)],
                                  "set_num string, part_num string, color_id long, retired_on date")
    elements = inventory.element_availability(lines)
    assert "Join" not in _plan(elements)
    assert sorted(map(tuple, elements.collect())) == [("p", 1, 2, 1, "s2", None), ("q", None, 1, 0, None, day)]


def test_silver_lines(tables):
    lines, inventories = tables
    assert _tasks(silver.judged_rows(lines, "inventory_parts", inventories), "inventory_id") == {"123"}
