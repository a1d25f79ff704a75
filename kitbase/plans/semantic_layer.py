"""The documented semantic layer: typed tables, the licensed-root flag and three certified views.

Tables are managed tables of one schema whose location is under the shared
folder. Every write replaces data and schema, so comments are applied again
right after each load: column comments travel with the DataFrame schema, the
table comment is set with a bound parameter so quotes and backslashes are
stored verbatim. The certified metrics are published as SQL views over those
tables, so they always reflect the latest load.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kitbase import documentation
from kitbase.operators import definitions
from kitbase.operators.hierarchy import licensed_root_flag, licensed_themes, theme_walk
from kitbase.schemas import CATALOG_TABLES, SCHEMAS

# The catalog tables that each certified view reads.
METRIC_TABLES = {
    "ip_dependency_flag": ("brick_sets", "themes"),
    "set_complexity_score": ("brick_sets", "inventories", "inventory_parts"),
    "figure_density": ("inventories", "inventory_parts", "inventory_minifigs"),
}


def metric_sql(schema: str, view: str, tasks: int) -> str:
    """A certified metric over the tables of `schema`; `tasks` share the work on inventory lines."""
    t = {name: f"`{schema}`.`{name}`" for name in CATALOG_TABLES}
    if view == "ip_dependency_flag":
        return definitions.IP_DEPENDENCY_FLAG.format(brick_sets=t["brick_sets"], licensed=licensed_table(schema))
    latest = definitions.inline(definitions.LATEST_INVENTORY, inventories=t["inventories"])
    per_colour = definitions.inline(definitions.COLOUR_LINES, latest=latest, inventory_parts=t["inventory_parts"], tasks=tasks)
    counts = definitions.inline(definitions.NON_SPARE_COUNTS, colour_lines=per_colour)
    if view == "set_complexity_score":
        return definitions.SET_COMPLEXITY_SCORE.format(counts=counts, brick_sets=t["brick_sets"])
    figures = definitions.inline(definitions.FIGURE_COUNTS, latest=latest, inventory_minifigs=t["inventory_minifigs"])
    return definitions.FIGURE_DENSITY.format(counts=counts, figures=figures)


def create_schema(spark: SparkSession, schema: str, location: str) -> None:
    """Create the namespace if absent, with its managed tables under `location`."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION :loc", args={"loc": location})


def with_column_comments(df: DataFrame, comments: Mapping[str, str]) -> DataFrame:
    for name, text in comments.items():
        if name in df.columns:
            df = df.withMetadata(name, {"comment": text})
    return df


def overwrite_table(spark: SparkSession, df: DataFrame, qualified: str, table_comment: str | None,
                    column_comments: Mapping[str, str], table_format: str = "parquet") -> None:
    """Replace a table's data and schema, then reapply its table and column comments.

    `table_format` is any format that Spark can save tables in, also one that a package adds.
    """
    with_column_comments(df, column_comments).write.mode("overwrite").format(table_format).saveAsTable(qualified)
    if table_comment is not None:
        spark.sql(f"COMMENT ON TABLE {qualified} IS :c", args={"c": table_comment})


def attach_table(spark: SparkSession, schema: str, name: str, path: str, table_comment: str | None,
                 column_comments: Mapping[str, str]) -> None:
    """Register existing Parquet data as a documented external table (metadata only, no copy).

    The table is created in one catalog call with its schema carrying the
    column comments, and the table comment as its description.
    """
    spark.sql(f"DROP TABLE IF EXISTS `{schema}`.`{name}`")
    data_schema = T.StructType([
        T.StructField(f.name, f.dataType, True, {"comment": column_comments[f.name]} if f.name in column_comments else {})
        for f in SCHEMAS[name].fields
    ])
    spark.catalog.createTable(f"{schema}.{name}", path=path, source="parquet", schema=data_schema,
                              description=table_comment)


def licensed_table(schema: str) -> str:
    """The resolved licence flags of a schema's themes, kept in a schema beside it.

    A view can't walk a hierarchy of any depth, so the walk runs whenever themes
    are loaded, and the view reads its result.
    """
    return f"`{schema}_resolved`.`licensed_themes`"


def write_themes(spark: SparkSession, schema: str, themes: DataFrame, licensed_ids: Iterable[int],
                 table_format: str = "parquet") -> None:
    """Write the flagged themes, and the licence that each theme inherits."""
    licensed_ids = tuple(licensed_ids)
    overwrite_table(spark, licensed_root_flag(themes, licensed_ids), f"`{schema}`.`themes`",
                    documentation.TABLE_COMMENTS["themes"], documentation.COLUMN_COMMENTS["themes"], table_format)
    create_schema(spark, f"{schema}_resolved", spark.catalog.getDatabase(schema).locationUri + "_resolved")
    resolved = licensed_themes(theme_walk(spark.table(f"`{schema}`.`themes`")), licensed_ids)
    overwrite_table(spark, resolved, licensed_table(schema), None, {}, table_format)


def attach_catalog(spark: SparkSession, schema: str, paths: Mapping[str, str], licensed_ids: Iterable[int]) -> None:
    """Documented tables for the metric views: the tables of `paths` attached in place, themes flagged and written.

    Only the theme dimension is rewritten (it gains `is_licensed_root`); fact
    tables stay where they are.
    """
    for name, path in paths.items():
        if name == "themes":
            write_themes(spark, schema, spark.read.parquet(path), licensed_ids)
        else:
            attach_table(spark, schema, name, path, documentation.TABLE_COMMENTS[name],
                         documentation.COLUMN_COMMENTS[name])


def publish_metric(spark: SparkSession, schema: str, view: str) -> None:
    tasks = definitions.tasks_for(spark.table(f"`{schema}`.`inventory_parts`")) if "inventory_parts" in METRIC_TABLES[view] else 1
    spark.sql(f"CREATE OR REPLACE VIEW `{schema}`.`{view}` COMMENT :c AS {metric_sql(schema, view, tasks)}",
              args={"c": documentation.VIEW_COMMENTS[view]})


def load_catalog(spark: SparkSession, schema: str, typed: Mapping[str, DataFrame], licensed_ids: Iterable[int],
                 partitions: int | None = None, table_format: str = "parquet") -> None:
    """Overwrite the eight catalog tables from typed DataFrames; themes gain `is_licensed_root` first."""
    for name in CATALOG_TABLES:
        df = typed[name].repartition(partitions) if partitions else typed[name]
        if name == "themes":
            write_themes(spark, schema, df, licensed_ids, table_format)
        else:
            overwrite_table(spark, df, f"`{schema}`.`{name}`", documentation.TABLE_COMMENTS[name],
                            documentation.COLUMN_COMMENTS[name], table_format)


def publish_metric_views(spark: SparkSession, schema: str) -> None:
    for view in METRIC_TABLES:
        publish_metric(spark, schema, view)


def row_counts(spark: SparkSession, schema: str, tables: Iterable[str] = CATALOG_TABLES) -> DataFrame:
    """Row count of every table as one DataFrame (one job over all tables)."""
    frames = [
        spark.table(f"`{schema}`.`{t}`").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count")
        for t in tables
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def list_objects(spark: SparkSession, schema: str) -> DataFrame:
    """Objects of the schema with their kind from the catalog's table type and whether they carry a comment."""
    rows = [
        (t.name, "VIEW" if t.tableType == "VIEW" else "TABLE", bool(t.description))
        for t in spark.catalog.listTables(schema)
        if not t.isTemporary
    ]
    return spark.createDataFrame(rows, "object_name string, object_type string, has_comment boolean")
