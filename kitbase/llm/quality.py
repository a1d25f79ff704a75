"""A text quality classifier that compares how well good and bad examples help to compress a text.

Text close to the good examples shrinks more with their dictionary than with that of the bad ones. The difference
of both sizes, and the size itself, each for a byte of text, become a probability by logistic calibration.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitbase.llm.work import utf8, written

BLOCK_BYTES = 2048
LEVEL = 3
# Bounds on what is learned from: labelled texts and dictionary blocks, each for a class.
MOST_TEXTS = 4096
MOST_BLOCKS = 512


def blocks(text: bytes) -> list[bytes]:
    return [text[i:i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]


class _Sizes:
    """Compressed sizes of whole texts with either dictionary. Blocks are compressed alone, so that a long text
    doesn't become its own dictionary."""

    def __init__(self, good: bytes, bad: bytes):
        self.good, self.bad = (zstandard.ZstdCompressor(
            level=LEVEL, dict_data=zstandard.ZstdCompressionDict(x, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
            write_content_size=False, write_checksum=False, write_dict_id=False) for x in (good, bad))

    def signals(self, text: bytes) -> tuple[float, float]:
        parts = blocks(text)
        good, bad = (sum(len(c.compress(p)) for p in parts) for c in (self.good, self.bad))
        return (bad - good) / max(1, len(text)), good / max(1, len(text))


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries and the weights of (1, size difference, size). Without examples of both classes: no weights."""

    good: bytes = b""
    bad: bytes = b""
    weights: tuple[float, ...] = ()

    def signals(self, text: Column) -> Column:
        good, bad = self.good, self.bad

        @F.pandas_udf("difference double, size double")
        def compress(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            sizes = _Sizes(good, bad)
            for texts in batches:
                yield pd.DataFrame([sizes.signals(t) for t in texts], columns=["difference", "size"], dtype="float64")

        return compress(utf8(text))

    def with_score(self, docs: DataFrame, text_column: str = "text", score_column: str = "score") -> DataFrame:
        """`docs` with the probability, from 0 to 1, that a text is good. Null and empty texts count as the same text;
        all score 0.5 where nothing was learned. A column of the score's name is replaced."""
        if not self.weights:
            return docs.withColumn(score_column, F.lit(0.5))
        base, difference, size = self.weights
        signals = docs.withColumn("__signals", self.signals(F.col(text_column)))
        total = base + difference * F.col("__signals.difference") + size * F.col("__signals.size")
        return signals.withColumn(score_column, 1 / (1 + F.exp(-total))).drop("__signals")


def _logistic(signals: np.ndarray, good: np.ndarray) -> tuple[float, ...]:
    """Weights by Newton's method on standardised signals with a small ridge."""
    mean, spread = signals.mean(axis=0), signals.std(axis=0) + 1e-9
    x = np.column_stack((np.ones(len(signals)), (signals - mean) / spread))
    ridge, w = 0.1 * np.eye(x.shape[1]), np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (good - p) - ridge @ w)
    slopes = w[1:] / spread
    return (float(w[0] - slopes @ mean), *map(float, slopes))


def _examples(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, label_column: str) -> DataFrame:
    """(label, place, text) of at most MOST_TEXTS labelled texts of each class, in an order given by hashes of ids.

    Ids with contradicting labels are left out. Only ids are sampled, and they are few enough to broadcast, so that
    texts are read but not shuffled.
    """
    agreed = labels.where(F.col(id_column).isNotNull()).groupBy(F.col(id_column).alias("id")).agg(
        F.min(label_column).alias("label"), F.max(label_column).alias("other")).where("label = other and label in (0, 1)")
    order = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    chosen = agreed.join(docs.select(F.col(id_column).alias("id")).distinct(), "id", "left_semi").withColumn(
        "place", F.row_number().over(order)).where(F.col("place") <= MOST_TEXTS).select("id", "label", "place")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.join(F.broadcast(written(chosen, "quality")), "id").select("label", "place", "text")


def _dictionary_blocks(examples: DataFrame) -> dict[int, bytes]:
    """For each label, up to MOST_BLOCKS different blocks chosen by hash from its examples, as one dictionary."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(label, xxhash.xxh32_intdigest(b), b) for label, text in zip(batch["label"], batch["text"]) for b in blocks(text)]
            yield pd.DataFrame(rows, columns=["label", "place", "block"]).astype({"label": "int32", "place": "int64"})

    parts = examples.select(F.col("label").cast("int"), utf8(F.col("text")).alias("text")).mapInPandas(
        cut, "label int, place long, block binary").distinct()
    order = Window.partitionBy("label").orderBy("place", "block")
    chosen = parts.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= MOST_BLOCKS)
    found: dict[int, list[bytes]] = {0: [], 1: []}
    for row in chosen.orderBy("label", "nth").collect():
        found[row["label"]].append(bytes(row["block"]))
    return {label: b"".join(parts) for label, parts in found.items()}


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                label_column: str = "quality") -> QualityModel:
    """Learns from `labels` (id and a label, 1 good or 0 bad) over `docs`. Half of the examples fill the dictionaries,
    the others calibrate the score."""
    examples = written(_examples(docs, labels, id_column, text_column, label_column), "quality")
    dictionaries = _dictionary_blocks(examples.where("place % 2 = 1"))
    if not dictionaries[0] or not dictionaries[1]:
        return QualityModel()
    model = QualityModel(dictionaries[1], dictionaries[0])
    held = examples.where("place % 2 = 0").select("label", "place", model.signals(F.col("text")).alias("s"))
    rows = held.select("label", "place", "s.*").orderBy("label", "place", "size").toPandas()
    if rows["label"].nunique() < 2:
        return QualityModel()
    weights = _logistic(rows[["difference", "size"]].to_numpy(), rows["label"].to_numpy(dtype=float))
    return QualityModel(model.good, model.bad, weights)
