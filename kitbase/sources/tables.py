"""Read catalog tables stored as Parquet under one folder, one `<name>.parquet` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table; Catalyst prunes columns and pushes filters into this scan."""
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor: `Tables(spark, d).inventory_parts` scans `<d>/inventory_parts.parquet`.

    Every attribute access builds a fresh scan, so each query plan reads only the
    columns it uses.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)
