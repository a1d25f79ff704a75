"""A corpus from raw documents to training pieces: filtered, without copies, mixed by source and encoded.

Each stage is a function of (spark, docs, tables_dir) that returns documents in the columns it got, the last one
with piece ids instead of texts. Between stages the documents are written to the cluster's shared folder, where only the
result stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kitbase.llm import exact, jobs, mixture, simhash
from kitbase.llm.work import written
from kitbase.plans.workspace import only_result
from kitbase.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without text, and all where nothing could be learned, count as good; labels of unknown ids are ignored."""
    return jobs.good_documents(docs, read_table(spark, tables_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of equal texts the row with the smallest id stays; null texts are equal to empty ones."""
    return exact.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-copies stays, that with the smallest id; documents without words form one group."""
    return simhash.keep_one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that their sources meet their weights; null is a source of its own."""
    return mixture.mixed(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids instead of the text, in `piece_ids`, which replaces a column of that name; null texts have none."""
    return jobs.as_pieces(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    def all_stages() -> DataFrame:
        docs = read_table(spark, tables_dir, "documents")
        for i, (_, stage) in enumerate(STAGES):
            docs = stage(spark, docs, tables_dir)
            if i < len(STAGES) - 1:
                docs = written(docs, "pipeline")
        return docs

    return only_result(spark, "pipeline", all_stages)
