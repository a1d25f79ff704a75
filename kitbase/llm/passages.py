"""Removal of passages that an earlier document already has, word for word.

Hashes of all windows of consecutive words are matched. This isn't a relative Lempel-Ziv parse, which greedily takes the
longest match with a reference and goes on behind it: a repeated window that reaches over the end of such a match would be
missed, and each document would have to meet the index of every reference. Here each window is looked up by itself.

Documents are compared within their own block first. A factor is a longest run of windows that start in earlier documents
too. What stays unique in its block is then held against all other blocks.
For that, windows travel in groups under an anchor, the smallest hash of a few words within the window, which equal
windows share; so each window meets exactly those blocks that can have it, and a passage that very many documents
share is sent once for each block. Windows that reach over the end of a factor are checked like all others.
Windows that join a shared phrase to a document's own words can all get one anchor. Where they are very many, they are
grouped by their own hashes instead, so that equal ones still meet, but no task has to hold them all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitbase.llm.work import utf8

ANCHOR_WORDS = 4
BLOCK_WORDS = 1 << 20
HASH_BYTES = 6
ANCHOR_MASK = np.uint64((1 << 48) - 1)
# An anchor is full from so many windows on. Every task is sent the list of full anchors, so it has the MOST_FULL fullest
# ones: any other anchor has less than one in MOST_FULL of all windows. Blocks only report anchors with COUNTED_WINDOWS,
# which adds less than COUNTED_WINDOWS in BLOCK_WORDS. So a group never has more than FULL_ANCHOR windows and 0.003 % of all.
FULL_ANCHOR = 1 << 14
MOST_FULL = 100_000
COUNTED_WINDOWS = 16
# Rows of one anchor that are held before repeated ones among them are let go.
HELD_ROWS = 1 << 16
NO_ID = (1 << 63) - 1
FACTORS = "anchor long, id long, at long, hashes binary, length int"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _runs_hash(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each `size` consecutive words."""
    count = len(words) - size + 1
    factors = _mixed(np.arange(1, size + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total += words[i:i + count] * factors[i]
    return _mixed(total)


def _rows(anchors: np.ndarray, ids: np.ndarray, at: np.ndarray, hashes: np.ndarray | None, lengths: np.ndarray) -> pa.RecordBatch:
    if hashes is None:
        blobs = pa.nulls(len(ids), pa.binary())
    else:
        ends = np.concatenate(([0], np.cumsum(lengths))) * HASH_BYTES
        data = np.ascontiguousarray(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES])
        blobs = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
    return pa.RecordBatch.from_arrays(
        [pa.array(anchors.view(np.int64)), pa.array(ids), pa.array(at), blobs,
         pa.array((lengths if hashes is None else np.zeros_like(lengths)).astype(np.int32))],
        ["anchor", "id", "at", "hashes", "length"])


class _Windows(NamedTuple):
    """The windows of a block in order: their first word's place in the block, the number of their document, its id, their
    hash and anchor, and whether an earlier document of the block has them."""

    where: np.ndarray
    doc: np.ndarray
    owner: np.ndarray
    hashes: np.ndarray
    anchors: np.ndarray
    seen: np.ndarray


def _windows(words: np.ndarray, doc: np.ndarray, ids: np.ndarray, window: int) -> _Windows:
    """`doc` numbers each word's document, and ids has these documents' ids."""
    count = len(words) - window + 1
    hashes = _runs_hash(words, window)
    anchors = _runs_hash(words, min(ANCHOR_WORDS, window))
    least = anchors[:count].copy()
    for i in range(1, window - min(ANCHOR_WORDS, window) + 1):
        np.minimum(least, anchors[i:i + count], out=least)
    # Shorter anchors make smaller rows; with the window's hash, 96 bits tell windows apart.
    least &= ANCHOR_MASK
    where = np.flatnonzero(doc[:count] == doc[window - 1:])
    hashes, least, doc = hashes[where], least[where], doc[where]
    owner = ids[doc]
    order = np.lexsort((owner, hashes))
    first = np.concatenate(([True], hashes[order][1:] != hashes[order][:-1]))
    earliest = np.empty_like(owner)
    earliest[order] = owner[order][np.flatnonzero(first)[np.cumsum(first) - 1]]
    return _Windows(where, doc, owner, hashes, least, owner > earliest)


def _anchor_counts(found: _Windows, tags: np.ndarray, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The anchors that many windows of a block will be sent under."""
    anchors, counts = np.unique(found.anchors[~found.seen], return_counts=True)
    many = counts >= COUNTED_WINDOWS
    yield pa.RecordBatch.from_arrays([pa.array(anchors[many].view(np.int64)), pa.array(counts[many])], ["anchor", "windows"])


def _factors(full: np.ndarray):
    """Factors a block: first runs of windows that an earlier document of the block has (no hashes), then the others
    under their anchors, or under a hash of their own if the anchor is one of `full`."""
    def run(found: _Windows, tags: np.ndarray, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        where, doc, owner, hashes, anchors, seen = found
        anchors = np.where(np.isin(anchors, full), _mixed(anchors + hashes) & ANCHOR_MASK, anchors)
        at = (where - starts[doc]) | tags[doc] << 32
        # A row holds consecutive windows of a document: a whole factor seen in the block, or unseen windows with one anchor.
        goes_on = (doc[1:] == doc[:-1]) & (where[1:] == where[:-1] + 1) & (seen[1:] == seen[:-1])
        cut = np.flatnonzero(np.concatenate(([True], ~goes_on | (~seen[1:] & (anchors[1:] != anchors[:-1])))))
        lengths = np.diff(np.append(cut, len(where)))
        known = seen[cut]
        # Factors need no comparison, so they are dealt by document: a passage that very many share fills no single task.
        document = _mixed((owner ^ tags[doc] << 32).view(np.uint64))
        yield _rows(document[cut][known], owner[cut][known], at[cut][known], None, lengths[known])
        yield _rows(anchors[cut][~known], owner[cut][~known], at[cut][~known], hashes[~seen], lengths[~known])
    return run


def _each_block(window: int, rows: Callable[[_Windows, np.ndarray, np.ndarray], Iterator[pa.RecordBatch]]):
    """What `rows` makes of each block's windows and its documents' tags and first words' places."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, ids, tags, size, digest = [], [], [], 0, xxhash.xxh64_intdigest

        def block() -> Iterator[pa.RecordBatch]:
            lengths = np.array([len(h) for h in hashes], np.int64)
            found = _windows(np.concatenate(hashes), np.repeat(np.arange(len(ids)), lengths), np.array(ids, np.int64), window)
            return rows(found, np.array(tags, np.int64), np.cumsum(lengths) - lengths)

        for batch in batches:
            for i, tag, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                words = text.as_py().split()
                if len(words) < window:
                    continue
                hashes.append(np.fromiter(map(digest, words), np.uint64, len(words)))
                ids.append(i)
                tags.append(tag)
                size += len(words)
                if size >= BLOCK_WORDS:
                    yield from block()
                    hashes, ids, tags, size = [], [], [], 0
        if ids:
            yield from block()
    return run


class _Block:
    """Rows of one or more anchors, to be compared with each other."""

    def __init__(self, table: pa.Table):
        table = table.combine_chunks()
        self.ids, self.at = (table.column(c).to_numpy() for c in ("id", "at"))
        self.anchors, self.hashes = table.column("anchor").to_numpy(), table.column("hashes")
        # Rows with hashes have one for each window.
        self.lengths = table.column("length").to_numpy() + pc.fill_null(pc.binary_length(self.hashes), 0).to_numpy() // HASH_BYTES

    def factors(self) -> Iterator[pa.RecordBatch]:
        known = self.hashes.is_null().to_numpy()
        yield _found(self.ids[known], self.at[known], self.lengths[known])
        ids, at, lengths, anchors = (x[~known] for x in (self.ids, self.at, self.lengths, self.anchors))
        if not len(ids) or (anchors[1:] != anchors[:-1]).all():
            return
        data = np.frombuffer(b"".join(self.hashes.drop_null().to_pylist()), np.uint8).reshape(-1, HASH_BYTES)
        hashes = np.zeros((len(data), 8), np.uint8)
        hashes[:, :HASH_BYTES] = data
        row = np.repeat(np.arange(len(ids)), lengths)
        key, owner = hashes.view("<u8").ravel(), ids[row]
        anchor = np.cumsum(np.concatenate(([0], anchors[1:] != anchors[:-1])))[row]
        order = np.lexsort((owner, key, anchor))
        first = np.concatenate(([True], (key[order][1:] != key[order][:-1]) | (anchor[order][1:] != anchor[order][:-1])))
        earliest = np.empty_like(owner)
        earliest[order] = owner[order][np.flatnonzero(first)[np.cumsum(first) - 1]]
        seen = np.flatnonzero(owner > earliest)
        if len(seen):
            place = seen - (np.cumsum(lengths) - lengths)[row[seen]]
            cut = np.flatnonzero(np.concatenate(([True], (row[seen][1:] != row[seen][:-1]) | (seen[1:] != seen[:-1] + 1))))
            yield _found(ids[row[seen][cut]], at[row[seen][cut]] + place[cut], np.diff(np.append(cut, len(seen))))


def _found(ids: np.ndarray, at: np.ndarray, lengths: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(at), pa.array(lengths.astype(np.int32))], ["id", "at", "length"])


def _first_rows(table: pa.Table) -> pa.Table:
    """Of an anchor's rows with the same windows, the first: later rows need no others to be compared with."""
    table = table.filter(pc.is_valid(table["hashes"]))
    same = table["hashes"].combine_chunks().dictionary_encode().indices.to_numpy()
    return table.take(pa.array(np.sort(np.unique(same, return_index=True)[1])))


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by anchor and id; the last anchor of a batch may go on in the next."""
    held: list[pa.RecordBatch] = []
    most = HELD_ROWS
    for batch in batches:
        if not batch.num_rows:
            continue
        anchors = batch.column(0).to_numpy()
        open_from = int(np.searchsorted(anchors, anchors[-1]))
        if held and held[-1].column(0)[-1].as_py() != anchors[0]:
            yield from _Block(pa.Table.from_batches(held)).factors()
            held = []
        if open_from:
            yield from _Block(pa.Table.from_batches([*held, batch.slice(0, open_from)])).factors()
            held = []
        held.append(batch.slice(open_from))
        if sum(b.num_rows for b in held) > most:
            table = pa.Table.from_batches(held)
            yield from _Block(table).factors()
            table = _first_rows(table)
            held, most = table.combine_chunks().to_batches(), max(HELD_ROWS, 2 * table.num_rows)
    if held:
        yield from _Block(pa.Table.from_batches(held)).factors()


def _keys(id_column: str, text_column: str) -> tuple[Column, Column]:
    """An id that orders documents, and 31 bits of a text hash that tell rows with the same id apart."""
    tag = F.xxhash64(F.coalesce(F.col(text_column), F.lit(""))).bitwiseAND(F.lit((1 << 31) - 1))
    return F.coalesce(F.col(id_column), F.lit(NO_ID)), tag


def window_groups(docs: DataFrame, window: int = 13, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows of FACTORS. Equal windows of different blocks have the same `anchor`, and none has a large share of all windows.

    Reads the documents once to find full anchors, and again for the rows.
    """
    key, tag = _keys(id_column, text_column)
    texts = docs.select(key.alias("id"), tag.alias("tag"), utf8(F.col(text_column)).alias("text"))
    counts = texts.mapInArrow(_each_block(window, _anchor_counts), "anchor long, windows long")
    full = counts.groupBy("anchor").agg(F.sum("windows").alias("windows")).where(F.col("windows") >= FULL_ANCHOR)
    full = full.orderBy(F.desc("windows"), "anchor").limit(MOST_FULL).select("anchor")
    return texts.mapInArrow(_each_block(window, _factors(np.array([r.anchor for r in full.collect()], np.uint64))), FACTORS)


def repeated_windows(docs: DataFrame, window: int = 13, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, tag, start, length): runs of `length` windows from word `start` on that also start in an earlier document."""
    compared = window_groups(docs, window, id_column, text_column).repartition("anchor").sortWithinPartitions("anchor", "id").mapInArrow(
        _compare_blocks, "id long, at long, length int")
    return compared.select("id", F.shiftright("at", 32).alias("tag"),
                           F.col("at").bitwiseAND(F.lit((1 << 32) - 1)).alias("start"), "length")


def _without(text: bytes, starts: list[int], lengths: list[int], window: int) -> tuple[int, int, bytes]:
    words = text.split()
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.add(starts, lengths) + window - 1, -1)
    covered = np.cumsum(change[:-1]) > 0
    return len(words), int(covered.sum()), b" ".join([w for w, c in zip(words, covered.tolist()) if not c])


def _cut_out(window: int, digest_only: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            starts, lengths = batch.column(2), batch.column(3)
            for row, text in enumerate(batch.column(1)):
                if starts[row].is_valid:
                    n, gone, rest = _without(text.as_py(), starts[row].as_py(), lengths[row].as_py(), window)
                else:
                    words = text.as_py().split()
                    n, gone, rest = len(words), 0, b" ".join(words)
                counts.append(n)
                removed.append(gone)
                kept.append(hashlib.sha256(rest).hexdigest() if digest_only else rest.decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["id", "n_words", "n_removed", "kept"])
    return run


def without_repeated_passages(docs: DataFrame, window: int = 13, id_column: str = "doc_id", text_column: str = "text",
                              digest_only: bool = False) -> DataFrame:
    """(id, n_words, n_removed, kept): each document without the words of passages that an earlier one has.

    A word goes if it lies in `window` consecutive words that also start in a document with a smaller id. `kept` has
    the other words joined by single spaces, or the SHA-256 of that in hex if `digest_only`. Null and empty texts have
    no words. Documents without an id come last and, like rows that share an id, take nothing from each other.
    """
    key, tag = _keys(id_column, text_column)
    runs = repeated_windows(docs, window, id_column, text_column).groupBy("id", "tag").agg(
        F.collect_set(F.struct("start", "length")).alias("runs"))
    rows = docs.select(key.alias("id"), tag.alias("tag"), utf8(F.col(text_column)).alias("text"), F.col(id_column).alias("own_id"))
    return rows.join(runs, ["id", "tag"], "left").select("own_id", "text", "runs.start", "runs.length").mapInArrow(
        _cut_out(window, digest_only), f"id {docs.schema[id_column].dataType.simpleString()}, n_words long, n_removed long, kept string")
