"""Repetitions within texts against a search over all starts and periods."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from kitbase.llm import runs
from tests.llm.conftest import LONG, ODD


def _brute(words, shortest=6, repeats=4):
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(shortest, repeats * period):
                found.setdefault((start, end), period)
            start = end - period + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def _collapsed(words, found):
    gone = {i for a, n, p in found for i in range(a + p, a + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def _texts():
    rng = random.Random(3)
    for size in [0, 1, 5, 6, 7, 60, 300]:
        for letters in ["a", "ab", "abc", "abcdefgh"]:
            for _ in range(6):
                words = [rng.choice(letters) for _ in range(size)]
                if size > 10:
                    at, period = rng.randrange(size), rng.randint(1, 9)
                    words[at:] = [words[at + i % min(period, size - at)] for i in range(size - at)]
                yield words


def test_runs_equal_a_search_over_all_periods():
    texts = list(_texts())
    for shortest, repeats in [(6, 4), (4, 3), (12, 6)]:
        words = np.array([ord(w) for t in texts for w in t])
        doc = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        starts = np.cumsum([0, *map(len, texts)]).tolist()
        expected = [(starts[i] + a, n, p) for i, t in enumerate(texts) for a, n, p in _brute(t, shortest, repeats)]
        assert [tuple(r) for r in runs.find_runs(words, doc, shortest, repeats).tolist()] == expected


def test_documents_without_repetitions(spark, odd_docs, no_docs):
    assert runs.without_repetitions(no_docs).count() == 0
    repeated = {r.id: r for r in runs.without_repetitions(odd_docs.where("doc_id is not null")).collect()}
    assert runs.without_repetitions(odd_docs).count() == len(ODD)
    assert repeated[3].runs == repeated[4].runs == repeated[5].runs == [] and repeated[5].collapsed == ""
    assert repeated[7].collapsed == LONG and repeated[2].collapsed == ODD[0][1]

    texts = [" ".join(t) for t in _texts()] + ["one  two\n" * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    found = runs.without_repetitions(docs).select("*", runs.strongest_run(F.col("runs")).alias("best")).collect()
    for row in found:
        words = texts[row.id].split()
        expected = _brute(words) if len(words) < 1000 else [(0, 100_000, 2)]
        assert [tuple(r) for r in row.runs] == expected
        assert row.collapsed == (_collapsed(words, expected) if len(words) < 1000 else "one two")
        assert row.best == (min(row.runs, key=lambda r: (-r.length / r.period, r.start, r.period)) if expected else None)
