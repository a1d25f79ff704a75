"""Passages that repeat themselves over and over within a text, and texts without these repetitions.

A run is a stretch of words with some period that no neighbouring word continues. It is the union of two overlapping
occurrences of the same words, a period apart, that can't be extended: a maximal pair. All of these come from a walk over
the tree of LCP intervals, that is of groups of suffixes with a common start, from the leaves up. Each interval lists its
positions in the text with the class of the word to their left. Where two child intervals meet, their common start ends,
so two of their positions with different left words are a maximal pair. Pairs whose distance is small against their
length are exactly the runs.
"""

from __future__ import annotations

import hashlib
from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitbase.llm.work import utf8

SHORTEST = 6
REPEATS = 4
BYTES_AT_ONCE = 1 << 22
RUNS = "array<struct<start: long, length: long, period: long>>"


class _Suffixes:
    """The order and common starts of all suffixes of some texts that share about their first `least` words with another one.

    Suffixes are sorted by their first two, four, eight and so on words; those that are settled take no further part.
    """

    def __init__(self, words: np.ndarray, doc: np.ndarray, least: int):
        """`words` are numbers from 1; `doc` numbers the text that each word belongs to, and a suffix ends with its text."""
        n = len(words)
        following = np.zeros(n, np.int64)
        following[:-1] = np.where(doc[1:] == doc[:-1], words[1:], 0)
        key = (doc.astype(np.int64) * (int(words.max(initial=0)) + 1) + words) * (int(words.max(initial=0)) + 1) + following
        order = np.argsort(key, kind="stable")
        self.doc, self.words = doc, words
        self.levels: list[tuple[int, np.ndarray]] = []
        ranks, tied = self._ranked(np.zeros(n, np.int32), order, key[order])
        size = 2
        self.shared = tied
        while len(tied):
            self.levels.append((size, ranks))
            if size <= least:
                self.shared = tied
            # Behind the end of the text comes nothing, which sorts first.
            at = np.minimum(tied + size, n - 1)
            rest = np.where((tied + size < n) & (doc[at] == doc[tied]), ranks[at] + 1, 0).astype(np.int64)
            key = ranks[tied].astype(np.int64) * (n + 1) + rest
            order = np.argsort(key, kind="stable")
            ranks, tied = self._ranked(ranks, tied[order], key[order])
            size *= 2
        self.order = self.shared[np.argsort(ranks[self.shared])]

    def _ranked(self, ranks: np.ndarray, order: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """New ranks for the suffixes in `order`, and those of them that still share theirs."""
        new = np.concatenate(([True], keys[1:] != keys[:-1])) if len(keys) else np.empty(0, bool)
        first = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        sizes = np.diff(np.append(first, len(keys)))
        # A group that is sorted anew keeps its first rank; its parts count on from there.
        old = ranks[order]
        again = np.concatenate(([True], old[1:] != old[:-1])) if len(old) else np.empty(0, bool)
        base = np.maximum.accumulate(np.where(again, np.arange(len(old)), 0))
        ranks = ranks.copy()
        ranks[order] = old + (first[group] - base)
        return ranks, order[sizes[group] > 1]

    def common(self) -> np.ndarray:
        """How many words each suffix in `order` shares with the one before."""
        a, b = self.order[:-1].copy(), self.order[1:].copy()
        length, n = np.zeros(len(a), np.int64), len(self.words)
        for size, ranks in reversed([(1, self.words), *self.levels]):
            inside = (a < n) & (b < n)
            i, j = np.minimum(a, n - 1), np.minimum(b, n - 1)
            start = self.order[:-1]
            same = inside & (ranks[i] == ranks[j]) & (self.doc[i] == self.doc[start]) & (self.doc[j] == self.doc[start])
            step = np.where(same, size, 0)
            a, b, length = a + step, b + step, length + step
        return np.concatenate(([0], length))


def _maximal_pairs(order: list[int], common: list[int], left: list[int], least: int, shortest: int,
                   repeats: int) -> dict[tuple[int, int], int]:
    """(start, end) and period of all runs, from suffixes in order with the words that each shares with the one before."""
    found: dict[tuple[int, int], int] = {}

    def merged(a: list[int], b: list[int], length: int) -> list[int]:
        """The positions of two child intervals in text order; the smaller list is put into the larger one."""
        if len(a) < len(b):
            a, b = b, a
        for x in b:
            # Of all occurrences nearer than a third of their length, the next one is a smallest period away.
            at = bisect(a, x)
            for y in a[max(0, at - 1):at + 1]:
                low, period = min(x, y), abs(x - y)
                if left[x] != left[y] and length + period >= max(shortest, repeats * period):
                    run = low, low + period + length
                    found[run] = min(period, found.get(run, period))
        for x in b:
            insort(a, x)
        return a

    # Open intervals from the root down, each with its common length and positions.
    lengths, lists = [0], [[]]
    for x, length in zip(order, [*common[1:], 0]):
        # `length` is shared with the next suffix, so longer intervals end here.
        own = [x]
        while lengths[-1] > length:
            own = merged(lists.pop(), own, lengths.pop())
        if length < least:
            continue
        if lengths[-1] == length:
            lists[-1] = merged(lists[-1], own, length)
        else:
            lengths.append(length)
            lists.append(own)
    return found


def find_runs(words: np.ndarray, doc: np.ndarray, shortest: int = SHORTEST, repeats: int = REPEATS) -> np.ndarray:
    """Rows (start, length, period), by start and period, of all runs of at least `shortest` words and `repeats` periods.

    `words` are numbers from 1, and `doc` numbers the text of each word; starts count over all texts.
    """
    if shortest < 3 or repeats < 2:
        raise ValueError("a run has at least three words and two periods")
    # Two occurrences a period apart share at least so many words.
    least = shortest - shortest // repeats
    if len(words) < shortest:
        return np.empty((0, 3), np.int64)
    suffixes = _Suffixes(words, doc, least)
    # Texts start with a word of their own, so nothing extends a pair beyond them.
    left = np.concatenate(([0], np.where(doc[1:] == doc[:-1], words[:-1], 0)))
    found = _maximal_pairs(suffixes.order.tolist(), suffixes.common().tolist(), left.tolist(), least, shortest, repeats)
    return np.array(sorted((a, b - a, p) for (a, b), p in found.items()), np.int64).reshape(-1, 3)


def _numbered_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A number from 1 for each different word, and the text of each word."""
    parts = pc.ascii_split_whitespace(texts.cast(pa.string()))
    words, doc = pc.list_flatten(parts), pc.list_parent_indices(parts)
    filled = pc.greater(pc.binary_length(words), 0)
    numbers = words.filter(filled).dictionary_encode().indices
    return numbers.to_numpy().astype(np.int64) + 1, doc.filter(filled).to_numpy().astype(np.int64)


def _slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about BYTES_AT_ONCE of text, or a single longer text."""
    ends, low = np.cumsum(pc.binary_length(batch.column(column)).to_numpy()), 0
    while low < len(ends):
        high = int(np.searchsorted(ends, (ends[low - 1] if low else 0) + BYTES_AT_ONCE, "right"))
        yield batch.slice(low, max(1, high - low))
        low = max(low + 1, high)


def _collapse(shortest: int, repeats: int, digest_only: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in _slices(b, 1)):
            words, doc = _numbered_words(part.column(1))
            runs = find_runs(words, doc, shortest, repeats)
            starts = np.searchsorted(doc, np.arange(part.num_rows + 1))
            owner = doc[runs[:, 0]]
            firsts = np.searchsorted(owner, np.arange(part.num_rows + 1))
            runs[:, 0] -= starts[owner]
            kept = []
            for text, a, b in zip(part.column(1), firsts[:-1].tolist(), firsts[1:].tolist()):
                own = text.as_py().split()
                if a < b:
                    change = np.zeros(len(own) + 1, np.int64)
                    np.add.at(change, runs[a:b, 0] + runs[a:b, 2], 1)
                    np.add.at(change, runs[a:b, 0] + runs[a:b, 1], -1)
                    own = [w for w, covered in zip(own, np.cumsum(change).tolist()) if not covered]
                rest = b" ".join(own)
                kept.append(hashlib.sha256(rest).hexdigest() if digest_only else rest.decode())
            rows = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in range(3)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.ListArray.from_arrays(pa.array(firsts.astype(np.int32)), rows), pa.array(kept, pa.string())],
                ["id", "runs", "collapsed"])
    return run


def without_repetitions(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shortest: int = SHORTEST,
                        repeats: int = REPEATS, digest_only: bool = False) -> DataFrame:
    """(id, runs, collapsed) for every document: its runs by start and period, and its words without repetitions.

    A run has at least `shortest` words and `repeats` times its smallest period, and goes on as far as that period does.
    Of each run the first period stays. `collapsed` has the words left, joined by single spaces, or the SHA-256 of
    that in hex if `digest_only`. Null and empty texts have no runs and no words. Rows are treated each by itself, so
    repeated rows and ids give repeated results; further columns are not read. A task holds its longest text as a whole.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), utf8(F.col(text_column)).alias("text")).mapInArrow(
        _collapse(shortest, repeats, digest_only), f"id {kind}, runs {RUNS}, collapsed string")


def strongest_run(runs: Column) -> Column:
    """The run with the most repeats of its period; of equal ones the first, then that with the shorter period."""
    best = F.array_max(F.transform(runs, lambda r: F.struct(
        (r["length"] / r["period"]).alias("repeats"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"), r.alias("run"))))
    return best["run"]
