"""Arguments with other values than their defaults: patterns, added events, flags and table formats."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from kitbase.functions.redaction import MASK, PATTERNS
from kitbase.operators import events, hierarchy
from kitbase.plans import semantic_layer
from kitbase.schemas import SCHEMAS

START = dt.datetime(2026, 6, 1, 12)
# Made-up events and numbers.
EVENTS = [(1, 1, START, 4, None, "call 555-0100 or a@b.org"), (2, 1, START + dt.timedelta(seconds=9), 5, None, None), (3, 2, START, 4, None, "x")]


def test_own_patterns_are_masked_as_well(spark):
    log = spark.createDataFrame(EVENTS, SCHEMAS["recording_events"])
    text = lambda patterns: events.redact_events(log, patterns).where("event_id = 1").first().payload
    assert text((*PATTERNS, "[0-9]{3}-[0-9]{4}")) == f"call {MASK} or {MASK}"
    assert text(("[0-9]{3}-[0-9]{4}",)) == f"call {MASK} or a@b.org"


def test_events_are_added_at_given_times(spark):
    log = spark.createDataFrame(EVENTS, SCHEMAS["recording_events"])
    added = spark.createDataFrame([(1, 2.5, "own"), (None, 0.0, "all"), (9, 1.0, "unknown session")], "session_id long, seconds double, payload string")
    new = events.add_events(log, added).where("event_id is null").select("session_id", "ts", "event_type", "payload")
    assert sorted(map(tuple, new.collect())) == [
        (1, START, 5, "all"), (1, START + dt.timedelta(seconds=2.5), 5, "own"), (2, START, 5, "all")]
    assert events.add_events(log, added.limit(0)).count() == 3


def test_any_flag_is_inherited(spark):
    themes = spark.createDataFrame([(1, None, False), (2, 1, True), (3, 2, None), (4, 3, False), (5, 6, True), (6, 5, None)],
                                   "id long, parent_id long, retro boolean")
    flags = hierarchy.propagate_flag(hierarchy.theme_walk(themes), themes, "retro")
    assert {r.id: r.retro for r in flags.collect()} == {1: False, 2: True, 3: True, 4: True, 5: True, 6: True}


def test_tables_take_other_formats(spark, scratch):
    schema = f"own_format_{uuid.uuid4().hex}"
    semantic_layer.create_schema(spark, schema, f"{scratch}/{schema}")
    try:
        semantic_layer.overwrite_table(spark, spark.range(3), f"`{schema}`.`t`", "three rows", {"id": "a number"}, table_format="orc")
        about = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE EXTENDED `{schema}`.`t`").collect()}
        assert about["Provider"].lower() == "orc" and about["Comment"] == "three rows"
        assert spark.table(f"`{schema}`.`t`").where(F.col("id") > 0).count() == 2
    finally:
        spark.sql(f"DROP SCHEMA `{schema}` CASCADE")
