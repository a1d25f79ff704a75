"""Streams over landed increments: stopping and restarting gives the batch result exactly."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kitbase.operators import events, prices
from kitbase.schemas import SCHEMAS
from kitbase.sources.tables import read_table, table_path
from kitbase.streaming import increments


def land_in_increments(tables_dir: str, table: str, folder: str, pieces: int) -> str:
    """Copy a table into `pieces` files in stored order, oldest modification time first."""
    os.makedirs(folder, exist_ok=True)
    data = pq.read_table(table_path(tables_dir, table))
    step = -(-data.num_rows // pieces)
    for i in range(pieces):
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(data.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return f"{data_root}/sf0.001"


def test_price_stream_survives_restart(spark, tables_dir, scratch):
    src = land_in_increments(tables_dir, "set_prices", f"{scratch}/landing", 5)
    ck, store_root = f"{scratch}/ck", f"{scratch}/store"
    increments.price_stream_upsert(spark, src, store_root, ck, max_files=1, max_batches=2)
    store = increments.price_stream_upsert(spark, src, store_root, ck)
    want = prices.price_index(read_table(spark, tables_dir, "set_prices"))
    assert multiset(store.current()) == multiset(want)


def test_recording_stream_writes_each_event_once(spark, tables_dir, scratch):
    src = land_in_increments(tables_dir, "recording_events", f"{scratch}/landing", 4)
    ck, out = f"{scratch}/ck", f"{scratch}/out"
    increments.recording_stream_redact(spark, src, out, ck, max_files=1, max_batches=1)
    increments.recording_stream_redact(spark, src, out, ck)
    got = spark.read.parquet(out)
    want = events.redact_events(read_table(spark, tables_dir, "recording_events")).dropDuplicates()
    assert got.count() == got.select("event_id").distinct().count()
    assert multiset(got) == multiset(want)
