"""Silver layer: cleaned, typed and linked catalog tables with a reject table.

Bronze is the raw landed text; silver types every column leniently
(`try_cast`, so a malformed value becomes a reject instead of a failed job),
keeps one row per primary key, and keeps fact rows only when their parent row
exists. Repeated lines stay, since the certified metrics count them. Every
removed row is kept with its reason.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitbase.operators.definitions import tasks_for
from kitbase.schemas import FLAG_COLUMNS, SCHEMAS

PRIMARY_KEYS = {
    "brick_sets": "set_num", "themes": "id", "parts": "part_num", "colors": "id",
    "inventories": "id", "minifigs": "fig_num",
}
# Rows of these tables are kept only when the referenced parent exists.
REQUIRED_PARENTS = {
    "inventories": ("set_num", "brick_sets", "set_num"),
    "inventory_parts": ("inventory_id", "inventories", "id"),
    "inventory_minifigs": ("inventory_id", "inventories", "id"),
}


def lenient_typing(raw: DataFrame, name: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Columns by name, trimmed text, `try_cast` to the schema; `_bad` lists columns that failed.

    `keep` names further columns passed through unchanged.
    """
    schema = SCHEMAS[name]
    flags = FLAG_COLUMNS.get(name, ())
    present = {c.lower(): c for c in raw.columns}
    typed, failed = [], []
    types = {f.name: f.dataType for f in raw.schema.fields}
    for field in schema.fields:
        src = present.get(field.name.lower())
        if src is not None and types[src] == field.dataType:
            # Already typed (a Parquet source): nothing to parse.
            typed.append(F.col(f"`{src}`").alias(field.name))
            continue
        text = F.col(f"`{src}`").cast("string") if src else F.lit(None).cast("string")
        if field.name in flags:
            token = F.lower(F.trim(text))
            value = F.when(token == "t", True).when(token == "f", False).when(token == "true", True).when(
                token == "false", False)
            bad = text.isNotNull() & (F.trim(text) != "") & value.isNull()
        elif field.dataType.simpleString() == "string":
            value, bad = text, F.lit(False)
        else:
            value = F.expr(f"try_cast(trim(`{src}`) AS {field.dataType.simpleString()})") if src else F.lit(None).cast(
                field.dataType)
            bad = text.isNotNull() & (F.trim(text) != "") & value.isNull()
        typed.append(value.cast(field.dataType).alias(field.name))
        failed.append(F.when(bad, F.lit(field.name)))
    if not failed:
        # Nothing had to be parsed, so no value can fail.
        return raw.select(*typed, F.lit("").alias("_bad"), *keep)
    return raw.select(*typed, F.concat_ws(",", *failed).alias("_bad"), *keep)


def _with_repeats_judged(rows: DataFrame, key: str) -> DataFrame:
    """One row per non-null key stays: the largest by all columns. The others get their reason."""
    columns = rows.columns
    others = F.struct(*[c for c in columns if c != key])
    counted = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    best = counted.groupBy(key).agg(F.max(others).alias("_best"))

    def verdict(reason: str | None, copies: F.Column) -> F.Column:
        return F.struct(F.lit(reason).cast("string").alias("reason"), copies.cast("bigint").alias("copies"))

    stays, again = verdict(None, F.lit(1)), verdict("repeated_row", F.col("_n") - 1)
    verdicts = (F.when(others != F.col("_best"), F.array(verdict("duplicate_key", F.col("_n"))))
                .when(F.col("_n") > 1, F.array(stays, again)).otherwise(F.array(stays)))
    return counted.join(best, key).select(*columns, F.inline(verdicts))


def judged_rows(raw: DataFrame, name: str, parents: DataFrame | None = None) -> DataFrame:
    """The typed rows of one table with `reason`, `copies` and `raw`.

    `reason` is NULL for rows that belong to the silver table, and otherwise the
    one reason why a row was rejected. Equal rejected rows may share one row with
    their number in `copies`, so `copies` adds up to the rows of the raw table.
    `raw` keeps the original of a row with malformed values, as JSON.
    """
    key = PRIMARY_KEYS.get(name)
    columns = [f.name for f in SCHEMAS[name].fields]
    typed = lenient_typing(raw.withColumn("_raw", F.struct(*raw.columns)), name, keep=("_raw",))
    bad = typed.where(F.col("_bad") != "").select(
        *columns, F.concat(F.lit("bad_value:"), F.col("_bad")).alias("reason"), F.lit(1).cast("bigint").alias("copies"),
        F.to_json("_raw").alias("raw"))
    good = typed.where(F.col("_bad") == "").select(*columns)

    def once(rows: DataFrame, reason: str | None) -> DataFrame:
        return rows.select("*", F.lit(reason).cast("string").alias("reason"), F.lit(1).cast("bigint").alias("copies"))

    if key:
        kept = _with_repeats_judged(good.where(F.col(key).isNotNull()), key).unionByName(
            once(good.where(F.col(key).isNull()), "null_key"))
    else:
        # Lines have no key, and equal lines are lines of their own.
        kept = once(good, None)
    if parents is not None:
        column, _, parent_column = REQUIRED_PARENTS[name]
        known = parents.select(F.col(parent_column).alias(column)).distinct().withColumn("_known", F.lit(True))
        orphan = F.when(F.col("_known").isNull(), F.lit(f"orphan_{column}"))
        # A task that joins, sorts and writes rows gets a bounded number of them, however well the files are compressed.
        kept = kept.repartition(tasks_for(raw), column).join(known, column, "left").select(*columns, F.coalesce("reason", orphan).alias("reason"), "copies")
    return kept.withColumn("raw", F.lit(None).cast("string")).unionByName(bad)


def bronze_to_silver(raw: Mapping[str, DataFrame],
                     store: Callable[[str, DataFrame], DataFrame] = lambda name, df: df) -> dict[str, DataFrame]:
    """The judged rows of all catalog tables, parents before the rows that refer to them.

    `store` may write each table and return it as read back, so that later steps
    start from written rows.
    """
    judged: dict[str, DataFrame] = {}
    for name in sorted(raw, key=_generation):
        parent = REQUIRED_PARENTS[name][1] if name in REQUIRED_PARENTS else None
        judged[name] = store(name, judged_rows(raw[name], name, silver_rows(judged[parent]) if parent else None))
    return judged


def _generation(name: str) -> int:
    return 1 + _generation(REQUIRED_PARENTS[name][1]) if name in REQUIRED_PARENTS else 0


def silver_rows(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reason").isNull()).drop("reason", "copies", "raw")
