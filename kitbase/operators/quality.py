"""Data-quality checks: duplicate keys, orphan references, repeated rows and the data dictionary.

Each check is a grouped aggregate (partial aggregation map-side) or an anti
join; the per-table results are unioned into one small report, so a whole
check suite runs as one Spark job graph and returns one DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Primary keys checked for duplicates: (table, key column).
DUPLICATE_KEY_CHECKS = (
    ("brick_sets", "set_num"),
    ("themes", "id"),
    ("parts", "part_num"),
    ("colors", "id"),
    ("inventories", "id"),
    ("minifigs", "fig_num"),
)
# References checked for orphans: (table, column, target table, target column).
REFERENCE_CHECKS = (
    ("brick_sets", "theme_id", "themes", "id"),
    ("themes", "parent_id", "themes", "id"),
    ("inventories", "set_num", "brick_sets", "set_num"),
    ("set_prices", "set_num", "brick_sets", "set_num"),
    ("set_retirements", "set_num", "brick_sets", "set_num"),
    ("inventory_parts", "inventory_id", "inventories", "id"),
    ("inventory_minifigs", "inventory_id", "inventories", "id"),
    ("inventory_parts", "part_num", "parts", "part_num"),
    ("inventory_parts", "color_id", "colors", "id"),
    ("inventory_minifigs", "fig_num", "minifigs", "fig_num"),
)


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """Rows whose non-null key occurs more than once, and those distinct keys."""
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("bad_rows"),
        F.count(F.lit(1)).alias("bad_keys"),
    ).select(
        F.lit("duplicate").alias("check_kind"), F.lit(table).alias("table_name"), F.lit(key).alias("column_name"),
        "bad_rows", "bad_keys",
    )


def orphan_references(df: DataFrame, table: str, column: str, target: DataFrame, target_column: str) -> DataFrame:
    """Rows whose non-null reference matches no target value, and those distinct values.

    Rows are first counted per referenced value, so the join sees one row per
    value however often a value repeats. It is an outer join, as Spark would
    move an anti join in front of the count.
    """
    per_value = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    targets = target.select(F.col(target_column).alias("v")).where(F.col("v").isNotNull()).distinct()
    missing = per_value.join(targets.withColumn("found", F.lit(True)), "v", "left").where(F.col("found").isNull())
    return missing.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("bad_rows"),
        F.count(F.lit(1)).alias("bad_keys"),
    ).select(
        F.lit("orphan").alias("check_kind"), F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        "bad_rows", "bad_keys",
    )


def key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """All duplicate-key and orphan-reference checks, one row per check, zero counts included."""
    dups = [duplicate_keys(tables[t], t, k) for t, k in DUPLICATE_KEY_CHECKS]
    orphans = [orphan_references(tables[t], t, c, tables[tt], tc) for t, c, tt, tc in REFERENCE_CHECKS]
    return _union(dups + orphans)


def repeated_rows(df: DataFrame, table: str) -> DataFrame:
    """Row count, distinct-row count (NULL equal to NULL) and their difference for one table.

    Rows are counted by a hash. Only those whose hash occurs again are compared
    in full, so that long rows without copies aren't shuffled.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*df.columns))
    per_hash = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("n"))
    again = hashed.join(per_hash.where(F.col("n") > 1), "_hash", "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    parts = per_hash.select("n", F.when(F.col("n") == 1, 1).otherwise(0).alias("distinct")).unionByName(
        again.select(F.lit(0).alias("n"), F.lit(1).alias("distinct")))
    return parts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("distinct"), F.lit(0)).cast("bigint").alias("n_distinct_rows"),
    ).select(
        F.lit(table).alias("table_name"), "n_rows", "n_distinct_rows",
        (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_repeated"),
    )


def repeated_rows_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([repeated_rows(df, name) for name, df in tables.items()])


def column_profile(df: DataFrame, table: str, comments: Mapping[str, str] | None = None) -> DataFrame:
    """One row per column: type, 1-based position, non-null count and stored comment.

    All non-null counts of a table come from one aggregate pass, unpivoted to
    rows; the comment is taken from the column metadata, or from `comments`.
    """
    comments = comments or {}
    counts = df.agg(*[F.count(F.col(c)).alias(f"c{i}") for i, c in enumerate(df.columns)])
    counts = counts.unpivot([], [f"c{i}" for i in range(len(df.columns))], "slot", "non_null_count")
    meta = [
        (f"c{i}", f.name, f.dataType.simpleString(), i + 1, comments.get(f.name) or f.metadata.get("comment"))
        for i, f in enumerate(df.schema.fields)
    ]
    spark = df.sparkSession
    info = spark.createDataFrame(meta, "slot string, column_name string, data_type string, ordinal int, comment string")
    return counts.join(F.broadcast(info), "slot").select(
        F.lit(table).alias("table_name"), "column_name", "data_type", "ordinal",
        F.col("non_null_count").cast("bigint").alias("non_null_count"), "comment",
    )


def data_dictionary(tables: Mapping[str, DataFrame], comments: Mapping[str, Mapping[str, str]]) -> DataFrame:
    return _union([column_profile(df, name, comments.get(name)) for name, df in tables.items()])
