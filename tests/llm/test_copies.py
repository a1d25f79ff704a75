"""Exact and near copies and repeated passages against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from kitbase.llm import exact, passages, simhash
from kitbase.llm.components import connected_components
from kitbase.llm.work import id_of
from tests.llm.conftest import ODD


def _blank(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_copies(odd_docs):
    rows = exact.mark_copies(odd_docs).collect()
    assert len(rows) == len(ODD)
    groups = {}
    for i, text, _ in ODD:
        groups.setdefault(hashlib.sha256(_blank(text).encode()).hexdigest(), []).append(i)
    for r in rows:
        group = groups[r.text_sha256]
        assert (r.keep_id, r.group_size) == (min((i for i in group if i is not None), default=None), len(group))
    kept = [(r.text_sha256, r.doc_id) for r in rows if r.kept]
    assert sorted(d for d, _ in kept) == sorted(groups)
    left = exact.drop_copies(odd_docs)
    assert left.columns == odd_docs.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == sorted(str(i) for _, i in kept)


def test_frequent_text_is_counted_whole(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 1, "hot").otherwise(F.col("id").cast("string")).alias("text"))
    marked = exact.mark_copies(docs)
    assert marked.where("group_size = 1000 and keep_id = 1").count() == 1000
    assert marked.where("kept").count() == 2001


def _brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(odd_docs):
    small = [r for r in ODD if len(r[1] or "") < 1000]
    prints = {(i, _brute_fingerprint(t)) for i, t, _ in small}
    rows = simhash.near_duplicate_groups(odd_docs).select(id_of("row").alias("i"), "fingerprint", "component_id").collect()
    assert len(rows) == len(ODD)
    assert prints <= {(r.i, r.fingerprint % 2**64) for r in rows}
    group = {r.i: r.component_id for r in rows}
    assert group[2] == 1 and group[4] == group[5] == 3 and group[8] == 7 and group[10] == 10
    kept = simhash.keep_one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_close_fingerprints_connect_like_all_pairs(spark):
    rng = random.Random(5)
    values = {0, 2**63}
    for _ in range(40):
        centre = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 30])):
            value = centre
            for bit in rng.sample(range(64), rng.randint(0, 4)):
                value ^= 1 << bit
            values.add(value)
    values = sorted(values)
    roots = {v: v for v in values}

    def root(v):
        return v if roots[v] == v else root(roots[v])

    for i, a in enumerate(values):
        for b in values[:i]:
            if (a ^ b).bit_count() <= 4:
                roots[max(root(a), root(b))] = min(root(a), root(b))
    signed = spark.createDataFrame([(v - 2**64 if v >> 63 else v,) for v in values], "f long")
    found = {r.node % 2**64: r.root % 2**64 for r in connected_components(simhash.close_fingerprints(signed, 4)).collect()}
    same = {}
    for v in values:
        same.setdefault(root(v), set()).add(found.get(v, v))
    assert all(len(x) == 1 for x in same.values()) and len({min(x) for x in same.values()}) == len(same)


def _brute_passages(docs, size):
    first, out = {}, []
    order = lambda i: float("inf") if i is None else i
    for i, text, *_ in docs:
        words = (text or "").encode().split()
        for at in range(len(words) - size + 1):
            key = tuple(words[at:at + size])
            first[key] = min(first.get(key, float("inf")), order(i))
    for i, text, *_ in docs:
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - size + 1):
            if first[tuple(words[at:at + size])] < order(i):
                gone.update(range(at, at + size))
        out.append((str(i), len(words), len(gone), b" ".join(w for n, w in enumerate(words) if n not in gone).decode()))
    return sorted(out)


def test_repeated_passages(spark, odd_docs):
    got = passages.without_repeated_passages(odd_docs, 5)
    assert sorted((str(r.id), r.n_words, r.n_removed, r.kept) for r in got.collect()) == _brute_passages(ODD, 5)
    rng = random.Random(2)
    docs = [(rng.randint(0, 60), " ".join(rng.choice("abc") for _ in range(rng.randint(0, 40)))) for _ in range(80)]
    got = passages.without_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string").repartition(4), 6)
    assert sorted((str(r.id), r.n_words, r.n_removed, r.kept) for r in got.collect()) == _brute_passages(docs, 6)


def test_phrase_in_very_many_documents_fills_no_group(spark):
    # Made-up texts: one phrase between words of their own, which a later document repeats for every tenth.
    phrase = " ".join(f"shared{i}" for i in range(12))
    docs = [(i, " ".join([*(f"a{i}x{n}" for n in range(12)), phrase, *(f"b{i}x{n}" for n in range(12))])) for i in range(4000)]
    docs += [(i + 5000, text) for i, text in docs[::10]]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    windows = F.coalesce(F.octet_length("hashes") / passages.HASH_BYTES, F.lit(0))
    groups = passages.window_groups(frame).groupBy("anchor").agg(F.sum(windows).alias("windows"))
    assert groups.agg(F.max("windows")).first()[0] < passages.FULL_ANCHOR
    got = passages.without_repeated_passages(frame).collect()
    assert sorted((str(r.id), r.n_words, r.n_removed, r.kept) for r in got) == _brute_passages(docs, 13)


def test_long_groups_are_compared_in_parts(monkeypatch):
    monkeypatch.setattr(passages, "HELD_ROWS", 4)
    rows = [{"anchor": 7, "id": i // 2, "at": i, "hashes": bytes([i % 3] * passages.HASH_BYTES), "length": 0} for i in range(40)]
    schema = pa.schema([("anchor", pa.int64()), ("id", pa.int64()), ("at", pa.int64()), ("hashes", pa.binary()), ("length", pa.int32())])
    parts = [pa.RecordBatch.from_pylist(rows[i:i + 3], schema) for i in range(0, 40, 3)]
    found = [at for batch in passages._compare_blocks(iter(parts)) for at in batch.column(1).to_pylist()]
    assert sorted(found) == list(range(3, 40))


def test_empty_tables(no_docs):
    assert exact.mark_copies(no_docs).count() == exact.drop_copies(no_docs).count() == 0
    assert simhash.keep_one_of_each_group(no_docs).count() == 0
    assert passages.without_repeated_passages(no_docs).count() == 0
