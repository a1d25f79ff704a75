"""The Merkle manifest against one that is built node by node."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kitbase.llm import merkle


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _build(leaves, arity):
    """The root, and for each leaf its siblings level by level."""
    proofs, at, nodes = [[] for _ in leaves], list(range(len(leaves))), list(leaves)
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            low = place - place % arity
            proofs[leaf].append(("".join(nodes[low:place]), "".join(nodes[place + 1:low + arity])))
            at[leaf] = place // arity
        nodes = [_h(*nodes[i:i + arity]) for i in range(0, len(nodes), arity)]
    return nodes[0], proofs


def _expected(rows, arity):
    groups = defaultdict(list)
    for group, i, leaf in rows:
        groups[(group is not None, (group or "").encode())].append((i is not None, i or 0, leaf))
    built = [(sorted(groups[g]), *_build([leaf for *_, leaf in sorted(groups[g])], arity)) for g in sorted(groups)]
    root, above = _build([subroot for _, subroot, _ in built], arity)
    return root, sorted((str(i) if known else "", leaf, subroot, proof + above[k])
                        for k, (own, subroot, proofs) in enumerate(built) for (known, i, leaf), proof in zip(own, proofs))


@pytest.mark.parametrize("arity, block_leaves", [(2, 1024), (2, 4), (3, 9)])
def test_manifest_equals_one_built_node_by_node(spark, monkeypatch, arity, block_leaves):
    monkeypatch.setattr(merkle, "BLOCK_LEAVES", block_leaves)
    groups = ["en"] * 19 + ["de"] * 8 + ["é"] * 1 + [None] * 5 + ["fr"] * 3
    rows = [(g, i * 7 % 101, f"text {i}") for i, g in enumerate(groups)] + [("en", None, "no id"), ("en", 7, "same id"), ("en", 7, "same id")]
    docs = spark.createDataFrame(rows, "lang string, doc_id long, text string").repartition(3)
    leaf = merkle.row_digest(F.col("doc_id"), F.col("text"))
    found = merkle.manifest(docs, leaf, arity=arity, carried={"copy": F.col("text")}).withColumns(
        {"again": merkle.folded_root(F.col("leaf"), F.col("proof")), "proof_sha256": merkle.proof_digest(F.col("proof"))}).collect()

    def digest(i, text):
        return _h("-" if i is None else f"{len(str(i))}:{i}", f"{len(text.encode())}:{text}")

    root, expected = _expected([(g, i, digest(i, t)) for g, i, t in rows], arity)
    assert sorted(("" if r.id is None else str(r.id), r.leaf, r.subroot, [tuple(s) for s in r.proof]) for r in found) == expected
    assert {r.root for r in found} == {r.again for r in found} == {root}
    assert all(r.proof_sha256 == _h(*[a + b for a, b in r.proof]) for r in found)
    assert {r.copy for r in found} == {t for *_, t in rows}


def test_changed_row_no_longer_gives_the_root(spark):
    docs = spark.range(20).select(F.col("id").alias("doc_id"), F.lit("x").alias("lang"), F.col("id").cast("string").alias("text"))
    changed = merkle.row_digest(F.when(F.col("doc_id") == 5, "changed").otherwise(F.col("text")))
    rows = merkle.manifest(docs, merkle.row_digest(F.col("text")), carried={"received": changed})
    bad = rows.where(merkle.folded_root(F.col("received"), F.col("proof")) != F.col("root")).collect()
    assert [r.id for r in bad] == [5]


def test_single_row_and_no_rows(spark, no_docs):
    leaf = merkle.row_digest(F.col("text"))
    assert merkle.manifest(no_docs.withColumn("lang", F.lit("en")), leaf).count() == 0
    only = merkle.manifest(spark.createDataFrame([(1, None, None)], "doc_id long, lang string, text string"), leaf).first()
    assert only.root == only.subroot == only.leaf == _h("-") and only.proof == []
