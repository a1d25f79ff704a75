"""Inputs of unusual size: deep hierarchies, long passwords, line breaks at the end of numbers."""

from __future__ import annotations

from pyspark.sql import functions as F

from kitbase.functions.redaction import redact_payload
from kitbase.operators.hierarchy import hierarchy_faults, theme_lineage, theme_walk
from kitbase.schemas import SCHEMAS


def test_deep_chain_of_themes(spark):
    depth = 1200
    themes = spark.range(depth).select("id", F.lit("x").alias("name"), F.when(F.col("id") > 0, F.col("id") - 1).alias("parent_id"))
    lineage = theme_lineage(theme_walk(themes))
    assert lineage.where("root_id = 0 and depth = id").count() == depth


def test_long_cycle_of_themes(spark):
    size = 300
    themes = spark.range(size + 5).select("id", F.lit("x").alias("name"), F.when(F.col("id") >= size, F.col("id") - 1).otherwise(
        (F.col("id") + 1) % size).alias("parent_id"))
    faults = {r.fault: r["count"] for r in hierarchy_faults(theme_walk(themes)).groupBy("fault").count().collect()}
    assert faults == {"cycle": size, "below_fault": 5}


def test_long_password_is_masked(spark):
    # A made-up password, with and without escaped quotes.
    for part in ("s3cret", '\\"'):
        payload = '{"attr":"password","text":"' + part * 60_000 + '"}'
        masked = spark.createDataFrame([(payload,)], "p string").repartition(2).select(redact_payload(F.col("p"))).first()[0]
        assert len(masked) < 100 and part not in masked[27:-2]
