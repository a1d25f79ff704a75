"""Odd documents that every corpus operator must handle, and the library's path for Spark's Python workers."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).parents[2]), os.environ.get("PYTHONPATH", "")])

SCHEMA = "doc_id long, text string, source string, keep_id string, kept int, score int, size int, fingerprint int"
LONG = " ".join(f"word{i % 997}x{i}" for i in range(60_000))
# Made-up texts: nulls, blanks, copies with other white space, near copies, a repeated row and a very long one.
ODD = [
    (1, "The quick brown fox jumps over the lazy dog near the old river bank today", "b"),
    (2, "The  quick brown fox\njumps over the lazy dog near the old river bank today", "a"),
    (3, None, "a"), (4, "", None), (5, " \t\n", None), (6, "one", "a"),
    (7, LONG, "c"), (8, LONG + " end", "c"), (9, "Ünïcode 🦙 text ▁ here", "b"), (9, "Ünïcode 🦙 text ▁ here", "b"),
    (None, "a row without an id", "b"), (None, None, None), (10, "a row without an id", "d"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame([(*r, "x", 1, 2, 3, 4) for r in ODD], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
