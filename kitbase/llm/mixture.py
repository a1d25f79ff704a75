"""Mixing of text sources to target weights by repeating and sampling whole documents."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitbase.llm.work import NOT_BLANKS, written

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2
# Draws that are compared for each source; the one that comes nearest to the source's target is used.
DRAWS = 32
_SOURCE = ("no_source", "source_name")


def _source_key(source: Column) -> dict[str, Column]:
    return {"no_source": source.isNull(), "source_name": F.coalesce(source.cast("string"), F.lit(""))}


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(NOT_BLANKS)), F.lit(0)).cast("long")


def _numbered(sources: DataFrame) -> DataFrame:
    """`sources` with `place`, their rank from 0 by code point, null last, without a sort in one task."""
    in_part = (1 << 33) - 1
    rows = written(sources.orderBy(*_SOURCE).withColumn("at", F.monotonically_increasing_id()), "mixture")
    rows = rows.withColumn("part", F.shiftright("at", 33))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    return rows.join(starts, "part").withColumn("place", F.col("start") + F.col("at").bitwiseAND(F.lit(in_part))).drop(
        "at", "part", "start")


def _level(sources: DataFrame, total: float, most_repeats: float) -> float:
    """The words a source gets for each unit of weight, once what exceeds a source's limit is shared out again."""
    limit = F.col("source_size") * F.lit(float(most_repeats))
    level, before = 0.0, None
    while level != before:
        full = limit <= F.col("weight") * F.lit(level)
        taken, weight = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        before, level = level, (total - (taken or 0.0)) / weight if weight else math.inf
        level = max(level, before)
    return level


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE,
                   most_repeats: float = MOST_REPEATS) -> DataFrame:
    """(no_source, source_name, source_size, target) from one row (no_source, source_name, size) for each document.

    Sources by code point, null last, weigh `weights` in turn and share `share` times all words by weight. No target
    exceeds `most_repeats` times its source's words; the excess is shared again among the others.
    """
    sources = _numbered(sizes.groupBy(*_SOURCE).agg(F.sum("size").alias("source_size")))
    turn = F.array(*map(F.lit, weights))
    sources = written(sources.withColumn("weight", F.get(turn, F.pmod("place", F.lit(len(weights))).cast("int"))), "mixture")
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    level = _level(sources, share * words, most_repeats)
    target = F.least(F.col("source_size") * F.lit(float(most_repeats)), F.col("weight") * F.lit(level))
    return sources.select(*_SOURCE, "source_size", target.alias("target"))


def _copies(rate: Column, id_column: Column, draw: Column) -> Column:
    """floor(rate), and one more for a share of ids that equals the rest of the rate."""
    place = F.pmod(F.xxhash64(id_column, draw), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return F.floor(rate) + F.when(place < rate - F.floor(rate), 1).otherwise(0)


def _rates(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """`targets` with `rate`, copies for each document, and `draw`, the seed that meets the target best."""
    rated = targets.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    taken = [F.sum(F.col("size") * _copies(F.col("rate"), F.col("id"), F.lit(k))) for k in range(DRAWS)]
    misses = sizes.join(rated, [*_SOURCE]).groupBy(*_SOURCE).agg(
        F.array(*[F.abs(t - F.first("target")) for t in taken]).alias("misses"))
    best = F.array_position("misses", F.array_min("misses")).cast("int") - 1
    return rated.join(misses.select(*_SOURCE, best.alias("draw")), [*_SOURCE])


def mixing_plan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                weights: Sequence[int] = WEIGHTS, share: float = SHARE,
                most_repeats: float = MOST_REPEATS) -> tuple[DataFrame, DataFrame]:
    """(sizes, rates): a row for each document and one for each source, from which `copies_taken` follows."""
    sizes = written(docs.select(F.col(id_column).alias("id"), word_count(F.col(text_column)).alias("size"),
                                *[c.alias(k) for k, c in _source_key(F.col(source_column)).items()]), "mixture")
    return sizes, written(_rates(sizes, source_targets(sizes, weights, share, most_repeats)), "mixture")


def document_shares(docs: DataFrame, **options) -> DataFrame:
    """(id, size, source_size, target, taken): what the mix takes of every document, in words, repeats counted.

    Options as in `mixing_plan`. A null text has no words; null is a source of its own. Rows that share an id are
    taken alike, and so are all rows without one. The choice depends on ids and sizes alone, so reruns agree.
    """
    sizes, rates = mixing_plan(docs, **options)
    copies = _copies(F.col("rate"), F.col("id"), F.col("draw"))
    return sizes.join(rates, [*_SOURCE]).select("id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"))


def mixed(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", **options) -> DataFrame:
    """The mix itself: rows of `docs`, each as many times as it is taken, in the same columns."""
    _, rates = mixing_plan(docs, id_column=id_column, source_column=source_column, **options)
    rates = rates.select(*[F.col(c).alias(f"__{c}") for c in (*_SOURCE, "rate", "draw")])
    keyed = docs.withColumns({f"__key_{k}": c for k, c in _source_key(F.col(source_column)).items()})
    joined = keyed.join(rates, [F.col(f"__key_{c}") == F.col(f"__{c}") for c in _SOURCE])
    copies = _copies(F.col("__rate"), F.col(id_column), F.col("__draw")).cast("int")
    return joined.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), copies))).select(*docs.columns)
