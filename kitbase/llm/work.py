"""Intermediate tables and text conventions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitbase.plans.workspace import new_work_dir

# ASCII white space, which separates words everywhere in this package.
BLANKS = r"[\x20\x09-\x0D]+"
NOT_BLANKS = r"[^\x20\x09-\x0D]+"


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` as a Parquet table in the cluster's shared folder: computed once, and whole after executors are lost."""
    path = f"{new_work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(text: Column) -> Column:
    """The text's bytes; a null text counts as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def row_key(id_column: str, text_column: str) -> Column:
    """Tells rows apart even where ids repeat or are null: whether the id is missing, the id (else 0), a text hash."""
    return F.struct(
        F.col(id_column).isNull().alias("no_id"), F.coalesce(F.col(id_column), F.lit(0)).alias("id"),
        F.xxhash64(F.coalesce(F.col(text_column), F.lit(""))).alias("text_hash"),
    )


def id_of(row: str) -> Column:
    """The id, null where it was missing, of a column made by `row_key`."""
    return F.when(~F.col(f"{row}.no_id"), F.col(f"{row}.id"))
