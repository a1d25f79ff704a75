"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints are cut into so few segments that two of them within the allowed distance always have one
segment in which they differ by at most one bit. An index holds each segment once for each of its bits, with
that bit left out; fingerprints that share an entry are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitbase.llm.components import connected_components
from kitbase.llm.work import id_of, row_key, utf8, written

BITS = 64
SEED = 42
SHINGLES_AT_ONCE = 1 << 16
SMALL_BUCKET = 8


def fingerprint(text: bytes, words_per_shingle: int) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 for a text without words.

    A-Z count as a-z. Shingles are hashed with XXH64 and weigh once for each time they occur; a text with fewer
    words than a shingle is one shingle. A bit is set if it is set in over half the hashes.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(words_per_shingle, len(words))
    starts, ends = starts[: len(words) - span + 1].tolist(), ends[span - 1:].tolist()
    ones, digest = np.zeros(BITS, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        part = zip(starts[at:at + SHINGLES_AT_ONCE], ends[at:at + SHINGLES_AT_ONCE])
        hashes = np.array([digest(joined[a:b], SEED) for a, b in part], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def simhash(text: Column, words_per_shingle: int) -> Column:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words_per_shingle) for t in texts], dtype="int64")

    return fingerprints(utf8(text))


def index_keys(fingerprints: Column, max_distance: int) -> Column:
    """An array of index entries: for each bit, the segment that holds it without that bit, and the bit's place."""
    segments = max_distance // 2 + 1
    edges = [BITS * i // segments for i in range(segments + 1)]
    keys = []
    for low, high in zip(edges, edges[1:]):
        for bit in range(low, high):
            mask = ((1 << high) - (1 << low)) & ~(1 << bit)
            signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
            rest = F.shiftrightunsigned(fingerprints.bitwiseAND(F.lit(signed).cast("long")), low)
            # 7 bits name the wildcard; the others mix the segment, so that any segment width fits.
            keys.append(F.xxhash64(rest, F.lit(bit)) if high - low > BITS - 7
                        else F.shiftleft(rest, 7).bitwiseOR(F.lit(bit).cast("long")))
    return F.array(*keys)


def _spanning_links(values: np.ndarray, max_distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect the same fingerprints of a bucket as all close pairs would, at most one for each.

    What has been reached is never compared again, so a dense bucket takes about one pass for each of its few
    outliers instead of a comparison of all pairs.
    """
    left, reached = values[1:], [values[0]]
    while len(left):
        if not reached:
            reached, left = [left[0]], left[1:]
            continue
        one = reached.pop()
        near = np.bitwise_count(left ^ one) <= max_distance
        if near.any():
            yield one, left[near]
            reached.extend(left[near])
            left = left[~near]


def _bucket_links(keys: np.ndarray, values: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within the runs of equal keys."""
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(starts, len(keys)))
    small = np.repeat(sizes <= SMALL_BUCKET, sizes)
    left, right = [], []
    for apart in range(1, SMALL_BUCKET):
        a = np.flatnonzero(small[:-apart] & (keys[:-apart] == keys[apart:]))
        a = a[np.bitwise_count(values[a] ^ values[a + apart]) <= max_distance]
        left.append(values[a])
        right.append(values[a + apart])
    for at in np.flatnonzero(sizes > SMALL_BUCKET):
        for one, others in _spanning_links(values[starts[at]:starts[at] + sizes[at]], max_distance):
            left.append(np.full(len(others), one, np.uint64))
            right.append(others)
    return np.concatenate(left), np.concatenate(right)


def _link_buckets(max_distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Unsigned, as numpy counts the bits of a signed number's magnitude.
        keys, values = np.empty(0, np.int64), np.empty(0, np.uint64)
        for last, batch in _with_last(batches):
            if batch is not None:
                keys = np.concatenate((keys, batch.column(0).to_numpy()))
                values = np.concatenate((values, batch.column(1).to_numpy().view(np.uint64)))
            # The last bucket may go on in the next batch.
            whole = len(keys) if last else np.searchsorted(keys, keys[-1]) if len(keys) else 0
            if whole:
                a, b = _bucket_links(keys[:whole], values[:whole], max_distance)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["node", "other"])
                keys, values = keys[whole:], values[whole:]
    return run


def _with_last(batches: Iterator) -> Iterator[tuple[bool, object]]:
    for batch in batches:
        yield False, batch
    yield True, None


def close_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links (node, other) between distinct fingerprints at most `max_distance` bits apart.

    `fingerprints` has one BIGINT column without repeats. Not every close pair is listed, but any two close
    fingerprints are connected through links.
    """
    value = F.col(fingerprints.columns[0])
    index = fingerprints.select(F.explode(index_keys(value, max_distance)).alias("key"), value.alias("value"))
    buckets = index.repartition("key").sortWithinPartitions("key")
    return buckets.mapInArrow(_link_buckets(max_distance), "node long, other long").distinct()


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          words_per_shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """One row for each document: `row` (its key, see `row_key`), `fingerprint` and `component_id`.

    Documents whose fingerprints differ in at most `max_distance` bits are linked, and `component_id` is the
    smallest id reachable over links. Null and empty texts have fingerprint 0 and are linked like any other.
    Repeated rows stay, each with its group. A null id never names a group: component_id is null only where
    no document of the group has an id. Further columns of `docs` are not read.
    """
    prints = written(docs.select(row_key(id_column, text_column).alias("row"),
                                 simhash(F.col(text_column), words_per_shingle).alias("fingerprint")), "simhash")
    distinct = written(prints.groupBy("fingerprint").agg(F.min(id_of("row")).alias("first_id")), "simhash")
    links = close_fingerprints(distinct.select("fingerprint"), max_distance)
    roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(groups, "root").select("fingerprint", "root", "component_id"), "fingerprint")


def keep_one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           words_per_shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """The documents without near-duplicates: of each group, the row with the smallest id stays, whole.

    Rows with an id go before rows without one. Of rows that share the id, the one with the smallest text hash stays,
    and of wholly repeated rows any one.
    """
    groups = near_duplicate_groups(docs, id_column, text_column, words_per_shingle, max_distance)
    kept = groups.groupBy("root").agg(F.min("row").alias("__kept")).select("__kept")
    keyed = docs.withColumn("__row", row_key(id_column, text_column))
    parts = ("no_id", "id", "text_hash")
    chosen = keyed.join(kept, [F.col(f"__row.{p}") == F.col(f"__kept.{p}") for p in parts], "left_semi")
    same_row = Window.partitionBy(*[F.col(f"__row.{p}") for p in parts]).orderBy(F.lit(0))
    return chosen.withColumn("__copy", F.row_number().over(same_row)).where("__copy = 1").drop("__row", "__copy")
