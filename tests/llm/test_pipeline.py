"""The corpus pipeline: what it keeps, and what it leaves in the shared folder."""

from __future__ import annotations

import glob
import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kitbase.llm import jobs, pieces


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents: good prose, junk, exact and near copies, from two sources."""
    rng, root = random.Random(6), tmp_path_factory.mktemp("tables")
    words = ["".join(rng.choice("bcdfgl") + rng.choice("aeiou") for _ in range(rng.randint(1, 3))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n)).capitalize() + "."
    junk = lambda n: "".join(rng.choice("#$%&*0123456789XQZ!") for _ in range(n))
    docs = [(i, prose(120) if i % 4 else junk(700), "en", "web" if i % 3 else "books", 0) for i in range(400)]
    docs += [(1000 + i, docs[i][1].replace(" ", "  "), "en", "web", 0) for i in range(1, 40, 4)]
    docs += [(2000 + i, docs[i][1] + " End", "en", "web", 0) for i in range(2, 40, 4)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(0, 400, 2)], "doc_id long, quality int, toxic int").write.parquet(
        f"{root}/labels.parquet")
    return str(root)


def _left_behind(spark):
    return {os.path.dirname(p) for p in glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/kitbase/**/*.parquet", recursive=True)}


def test_pipeline_keeps_good_documents_once_and_only_its_result(spark, tables):
    before = _left_behind(spark)
    result = corpus_pipeline.run(spark, tables)
    rows = result.collect()
    assert len(_left_behind(spark) - before) == 1
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    # No junk, no copies; every good document of the source that is to be repeated.
    kept = {r.doc_id for r in rows}
    assert all(i < 400 and i % 4 for i in kept)
    assert {i for i in range(400) if i % 4 and i % 3 == 0} <= kept
    model = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for r in result.limit(20).withColumn("back", pieces.decoded(F.col("piece_ids"), model)).collect():
        assert r.back == texts[r.doc_id]


def test_near_duplicates_leave_only_their_result(spark, tables):
    before = _left_behind(spark)
    rows = {r.doc_id: r.component_id for r in jobs.near_duplicates(spark, tables).collect()}
    assert len(_left_behind(spark) - before) == 1
    assert all(rows[1000 + i] == i for i in range(1, 40, 4))


def test_pipeline_without_documents(spark, tables, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
