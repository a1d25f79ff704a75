"""Landed CSV files → typed catalog tables.

Landed files have a header row and arrive as text. They are read with every
column as a string and no inference pass, then columns are matched by header
name (order and extra columns do not matter) and cast to the fixed schema.
gzip files are read by the same reader; they cannot be split, so the typed
result is repartitioned before it is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kitbase.schemas import FLAG_COLUMNS, SCHEMAS

# Text that decodes to true in a landed flag column; anything else that is not NULL is false.
TRUE_TOKEN = "t"


def landed_file(landing_dir: str, name: str, compressed: bool = False) -> str:
    return f"{landing_dir.rstrip('/')}/{name}.csv" + (".gz" if compressed else "")


def read_landed_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """All columns as strings; doubled quotes inside quoted fields are one quote; empty fields are NULL.

    `multi_line` accepts line breaks inside quoted values at the cost of one
    task per file.
    """
    return (
        spark.read.option("header", True).option("inferSchema", False)
        .option("quote", '"').option("escape", '"').option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST").csv(path)
    )


def decode_flag(c: Column, true_value: str = TRUE_TOKEN) -> Column:
    """Text flag to boolean by exact equality; NULL stays NULL."""
    return c == F.lit(true_value)


def typed_projection(raw: DataFrame, schema: T.StructType, flags: tuple[str, ...] = ()) -> DataFrame:
    """Pick the schema's columns by name, decode flags and cast the rest; extra columns are dropped."""
    present = {c.lower(): c for c in raw.columns}
    cols = []
    for field in schema.fields:
        source = present.get(field.name.lower())
        if source is None:
            value = F.lit(None)
        elif field.name in flags:
            value = decode_flag(F.col(f"`{source}`"))
        else:
            value = F.col(f"`{source}`")
        cols.append(value.cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def load_catalog_table(raw: DataFrame, name: str) -> DataFrame:
    """Type one raw catalog table to its fixed schema."""
    return typed_projection(raw, SCHEMAS[name], FLAG_COLUMNS.get(name, ()))
