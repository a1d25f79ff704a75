"""Structured Streaming runners: read landed files as increments and keep tables current.

Sources are Parquet folders (or single files) read with a fixed schema. Each
micro-batch is bounded by the size of its files, so many small files go together. Progress is
checkpointed under the given checkpoint folder; a stopped job restarted with
the same checkpoint resumes at the first uncommitted increment, and a replayed
increment is absorbed by the idempotent stores.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitbase.functions.redaction import redact_payload
from kitbase.operators.events import EVENT_COLUMNS
from kitbase.schemas import SCHEMAS
from kitbase.streaming.stores import FeedStore, PriceStore

_GLOB_CHARS = re.compile(r"[*?\[\]{}]")


def source_glob(path: str) -> str:
    """The path as a glob matching exactly itself.

    The file source treats a plain path as a folder; a glob lets one Parquet
    file or one folder of landed files serve as the stream source alike.
    """
    path = path.rstrip("/")
    if _GLOB_CHARS.search(path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


# Files of about this size in all make a micro-batch.
BATCH_BYTES = 16 << 30


def read_increments(spark: SparkSession, path: str, table: str, max_files: int | None = None) -> DataFrame:
    """New files as micro-batches of `BATCH_BYTES`, or of `max_files` files when given."""
    bound = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(SCHEMAS[table]).option(*bound).parquet(source_glob(path))


def _run(writer, available_now: bool, max_batches: int | None):
    """Run to the end of the available input, or for `max_batches` micro-batches then stop."""
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    query = writer.trigger(processingTime="0 seconds").start()
    try:
        while query.isActive:
            progress = query.recentProgress
            done = sum(1 for p in progress if p.get("numInputRows", 0) > 0)
            if max_batches is not None and done >= max_batches:
                break
            query.awaitTermination(0.2)
    finally:
        query.stop()
    return query


def price_stream_upsert(spark: SparkSession, source: str, store_root: str, checkpoint: str,
                        max_files: int | None = None, max_batches: int | None = None) -> PriceStore:
    """Upsert every increment of price observations into the current-price table."""
    store = PriceStore(spark, store_root, expected=spark.read.schema(SCHEMAS["set_prices"]).parquet(source_glob(source)))
    stream = read_increments(spark, source, "set_prices", max_files)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, _batch_id: store.apply(batch)))
    _run(writer, max_batches is None, max_batches)
    return store


def feed_stream_merge(spark: SparkSession, source: str, inventory_parts: DataFrame, store_root: str,
                      checkpoint: str, max_files: int | None = None, max_batches: int | None = None) -> FeedStore:
    """Apply every increment of the supplier feed to inventory_parts, in arrival order."""
    store = FeedStore(spark, store_root, expected=inventory_parts)
    if not store.is_ready():
        store.initialise(inventory_parts)
    stream = read_increments(spark, source, "inventory_feed", max_files)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: store.apply(batch, batch_id)))
    _run(writer, max_batches is None, max_batches)
    return store


def recording_stream_redact(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                            max_files: int | None = None, max_batches: int | None = None) -> str:
    """Append redacted events, each event_id once, to a Parquet table at `out_path`.

    De-duplication keeps every event_id seen in the streaming state (no
    watermark: late events are never dropped). The file sink commits each
    micro-batch through its own log, so readers of `out_path` see every event
    once even after a restart.
    """
    stream = read_increments(spark, source, "recording_events", max_files)
    redacted = stream.dropDuplicates(["event_id"]).select(
        *[redact_payload(F.col(c)).alias(c) if c == "payload" else c for c in EVENT_COLUMNS]
    )
    writer = (redacted.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out_path))
    _run(writer, max_batches is None, max_batches)
    return out_path
