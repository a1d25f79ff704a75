"""Web archives that are damaged on purpose, and nearest vectors against brute force."""

from __future__ import annotations

import gzip
import math

import numpy as np
from pyspark.sql import functions as F

from kitbase.llm import neighbours, warc


def _archive(count):
    parts = [warc.record(i, f"http://example.org/{i}\n", b"<p>page %d</p>" % i, "0", None, "2026-01-01T00:00:00Z") + b"\0" for i in range(count)]
    return parts, b"".join(parts)


def test_salvage_recovers_all_but_the_damaged_record():
    parts, whole = _archive(5)
    start = len(parts[0]) + len(parts[1])
    # Deliberately corrupted: a flipped byte in the third record, junk before the fourth, the last one cut off.
    broken = bytearray(whole[:-10])
    broken[start + 60] ^= 255
    at = start + len(parts[2])
    broken[at:at] = b"junk WARC/1.1 \x1f\x8b\x08 junk"
    found = list(warc.salvage(bytes(broken)))
    assert [p.record_id for p in found if not p.problem] == [f"<urn:page:{i}>" for i in (0, 1, 3)]
    assert sum(p.length for p in found) == len(broken)
    assert [p.at for p in found if p.problem][0] == start


def test_salvage_of_other_compressions():
    parts, _ = _archive(4)
    plain = b"".join(map(gzip.decompress, parts))
    for data in (plain, gzip.compress(plain)):
        assert [p.payload for p in warc.salvage(data)] == [b"<p>page %d</p>" % i for i in range(4)]
    # Deliberately corrupted: a wrong length in the first record's header.
    found = list(warc.salvage(plain.replace(b"Content-Length: ", b"Content-Length: 9", 1)))
    assert [bool(p.problem) for p in found] == [True, False, False, False]
    assert list(warc.salvage(b"")) == []


def test_salvage_of_a_damaged_archive_compressed_as_a_whole():
    rng = np.random.default_rng(3)
    pages = [rng.bytes(3000).hex().encode() for _ in range(60)]
    plain = b"".join(gzip.decompress(warc.record(i, "u", p, "0", None, "2026-01-01T00:00:00Z") + b"\0") for i, p in enumerate(pages))
    packed = gzip.compress(plain, mtime=0)
    ids = lambda data: [int(p.record_id[10:-1]) for p in warc.salvage(data) if not p.problem]
    # Deliberately corrupted: the end is missing, a wrong checksum, bytes overwritten in the middle, junk before the first record.
    assert ids(packed[:-1]) == ids(packed[:-8] + bytes(8)) == list(range(60))
    half = len(packed) // 2
    for data in (packed[:half], packed[:half] + b"\xff" * 300 + packed[half + 300:]):
        assert ids(data)[:28] == list(range(28)) and len(set(ids(data))) == len(ids(data))
        assert list(warc.salvage(data))[-1].problem == warc.GAP
    assert ids(gzip.compress(b"junk" + plain)) == list(range(60))
    # Stored blocks have the records in plain sight; each counts once, and an archive that follows is read as well.
    stored = gzip.compress(plain, 0)
    assert ids(stored[:-8]) == list(range(60))
    assert ids(packed[:half] + packed)[-60:] == list(range(60))
    # Without digests nothing shows which record was hit.
    bare = gzip.compress(plain.replace(b"WARC-Block-Digest", b"X-Other"))
    assert [p.problem for p in warc.salvage(bare[:-8] + bytes(8))] == [warc.UNCHECKED] * 60 + [warc.GAP]


def test_archives_round_trip(spark, tmp_path):
    copy = "x" * 200
    pages = [(5, "u", copy), (3, None, copy), (9, "u v", copy), (None, "u", copy), (1, "u", None), (2, "u", "short"), (4, "u", "short"), (3, None, copy)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit("x"))
    warc.write_archives(frame, f"{tmp_path}/archives")
    rows = warc.read_archives(spark, f"{tmp_path}/archives").collect()
    got = sorted((r.record_id, r.type, r.refers_to or "", r.payload_bytes) for r in rows)
    response, revisit = [("response", "", 200)], [("revisit", "<urn:page:3>", 200)]
    want = [("<urn:page:3>", *response[0])] * 2 + [(f"<urn:page:{i}>", *revisit[0]) for i in (5, 9, "")]
    want += [("<urn:page:1>", "response", "", 0), ("<urn:page:2>", "response", "", 5), ("<urn:page:4>", "response", "", 5)]
    assert got == sorted(want)
    warc.write_archives(frame.limit(0), f"{tmp_path}/none")
    assert warc.read_archives(spark, f"{tmp_path}/none").count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 8)) * rng.uniform(0.5, 2, size=(1500, 1))
    vectors[100:600] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 8), (2002, [math.nan] * 8), (2003, [None] + [9.0] * 7), (2004, [9.0] * 3), (None, [9.0] * 8), (2005, []), rows[7]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("rank", F.lit("x"))
    found = neighbours.nearest_neighbours(frame, F.col("vec_id") % 50 == 0, 10).collect()
    got = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append((r.id, r.score))
    assert sorted(got) == list(range(0, 1500, 50))
    hits = 0
    for q, near in got.items():
        scores = (vectors * vectors[q]).sum(axis=1)
        scores[q] = -np.inf
        want = np.lexsort((np.arange(1500), -scores))[:10]
        hits += len({i for i, _ in near} & set(want.tolist()))
        assert len(near) == 10 and all(abs(s - scores[i]) < 1e-12 for i, s in near)
    assert hits >= 0.9 * 10 * len(got)
    few = neighbours.nearest_neighbours(frame.where("vec_id < 4"), F.col("vec_id") == 0, 10)
    assert few.count() == 3
    assert neighbours.nearest_neighbours(frame.limit(0), F.col("vec_id") == 0, 10).count() == 0


def test_nearest_vectors_with_a_tree_that_grows(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(120, 16))[rng.integers(0, 120, 24_000)] + 0.3 * rng.normal(size=(24_000, 16))
    vectors[:3000] = vectors[0] + 0.01 * rng.normal(size=(3000, 16))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    rows = frame.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), (F.col("vec_id") % 200 == 0).alias("is_query"))
    # Fitted on 600 vectors at a time, so the top leaves are too large and get trees of their own.
    leaves, visits = neighbours.search_plan(rows, len(vectors), float(np.sqrt((vectors ** 2).sum(axis=1).max())), 10, 0.97, 600)
    sizes = {r["leaf"]: r["count"] for r in leaves.groupBy("leaf").count().collect()}
    assert sum(sizes.values()) == len(vectors) and max(sizes.values()) <= neighbours.FULL_LEAF_ROWS
    met = sum(sizes.get(leaf, 0) for r in visits.select("leaves").collect() for leaf in r.leaves)
    assert met < 0.5 * len(vectors) * 120

    found = {}
    for r in neighbours.nearest_neighbours(frame, F.col("vec_id") % 200 == 0, 10, most_sampled=600).collect():
        found.setdefault(r.query_id, set()).add(r.id)
    hits = 0
    for q in range(0, len(vectors), 200):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len(found[q] & set(np.argsort(-scores)[:10].tolist()))
        assert len(found[q]) == 10
    assert hits >= 0.9 * 10 * 120
