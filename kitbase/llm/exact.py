"""Exact duplicates of texts, with the most frequent texts settled before anything is shuffled.

A Misra-Gries pass finds digests that may be frequent. Their true counts make a small table of verified winners,
which is broadcast: rows of a frequent text learn their group where they are read. All other digests are rare
enough for an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitbase.llm.work import BLANKS, written

# A text with more than this share of all rows is frequent; so at most 1 / share digests are broadcast.
FREQUENT_SHARE = 0.001

COPY_COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")


def text_digest(text: Column) -> Column:
    """SHA-256 in hex of the text with each run of ASCII white space as one space; a null text counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " "), 256)


def frequent_texts(digests: DataFrame) -> DataFrame:
    """(digest, keep_id, group_size) of the frequent texts among `digests` (columns id and digest).

    The Misra-Gries summary misses no digest above FREQUENT_SHARE, but may name others; the exact count decides.
    """
    summary = digests.stat.freqItems(["digest"], FREQUENT_SHARE)
    candidates = summary.select(F.explode("digest_freqItems").alias("digest"))
    counts = digests.join(F.broadcast(candidates), "digest").groupBy("digest").agg(
        F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    return counts.where("group_size > 1")


def _with_copies(docs: DataFrame, digests: DataFrame) -> DataFrame:
    """`docs`, which has columns __id and __digest, with a struct __copy of the COPY_COLUMNS."""
    frequent = written(frequent_texts(digests), "exact")
    known = docs.join(F.broadcast(frequent.select(F.col("digest").alias("__digest"), F.struct("*").alias("__frequent"))),
                      "__digest", "left")
    settled = F.col("__frequent").isNotNull() & ~F.col("__id").eqNullSafe(F.col("__frequent.keep_id"))

    def decision(keep_id: Column, group_size: Column, kept: Column) -> Column:
        return F.struct(keep_id.alias("keep_id"), group_size.alias("group_size"), kept.alias("kept"),
                        F.col("__digest").alias("text_sha256"))

    # A frequent text's kept row goes the ordinary way as well, as rows may repeat with their id.
    group = Window.partitionBy("__digest")
    ordinary = known.where(~settled).withColumn("__copy", decision(
        F.coalesce("__frequent.keep_id", F.min("__id").over(group)),
        F.coalesce("__frequent.group_size", F.count("*").over(group)),
        F.row_number().over(group.orderBy(F.col("__id").asc_nulls_last())) == 1))
    removed = known.where(settled).withColumn("__copy", decision(
        F.col("__frequent.keep_id"), F.col("__frequent.group_size"), F.lit(False)))
    return ordinary.unionByName(removed)


def _keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.withColumns({"__id": F.col(id_column), "__digest": text_digest(F.col(text_column))})


def mark_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) for every document, also those to drop.

    Texts are equal if they are the same but for runs of ASCII white space; null counts as empty. Of equal texts
    the row with the smallest id stays (`keep_id`); rows without an id stay only where no equal text has one, and of
    rows that share the id too, exactly one stays. Further columns of `docs` are not read.
    """
    digests = written(_keyed(docs, id_column, text_column).select(F.col("__id").alias("id"), F.col("__digest").alias("digest")),
                      "exact")
    rows = digests.select(F.col("id").alias("__id"), F.col("digest").alias("__digest"))
    return _with_copies(rows, digests).select(F.col("__id").alias(id_column), "__copy.*")


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of `docs` that `mark_copies` keeps, with all their columns."""
    keyed = _keyed(docs, id_column, text_column)
    digests = written(keyed.select(F.col("__id").alias("id"), F.col("__digest").alias("digest")), "exact")
    return _with_copies(keyed, digests).where("__copy.kept").select(*docs.columns)
