"""Raw session recordings: JSON arrays of events, typed one event at a time.

An event is an object with the members event_id, session_id, timestamp (microseconds since 1970, UTC), type, source and
data; others are ignored. Each is parsed by itself as a VARIANT, so a malformed event never costs its neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EVENT_TYPES = range(7)


def _member(name: str, kind: str) -> Column:
    return F.try_variant_get("event", f"$.{name}", kind)


def typed_events(arrays: DataFrame) -> DataFrame:
    """One row for each event of the JSON arrays in column `value`, with the reason why it is no valid one, or NULL.

    The reason is `type` if the event's type is no whole number from 0 to 6, else `data` if that is missing or null. What
    can be typed of a rejected event is kept. An array that is no valid JSON gives one rejected row with its text.
    """
    elements = arrays.select("value", F.explode_outer(F.from_json("value", "array<string>")).alias("element"))
    events = elements.select("value", "element", F.try_parse_json("element").alias("event"))
    number, data = _member("type", "double"), _member("data", "variant")
    is_number = F.schema_of_variant(_member("type", "variant")).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    has_data = data.isNotNull() & ~F.is_variant_null(data)
    payload = F.when(F.schema_of_variant(data) == "STRING", _member("data", "string")).otherwise(F.to_json(data))
    reason = F.when(~F.coalesce(is_number & number.isin(*map(float, EVENT_TYPES)), F.lit(False)), "type").when(
        ~F.coalesce(has_data, F.lit(False)), "data")
    return events.select(
        _member("event_id", "bigint").alias("event_id"), _member("session_id", "bigint").alias("session_id"),
        F.timestamp_add("MICROSECOND", _member("timestamp", "bigint"), F.expr("TIMESTAMP_NTZ '1970-01-01'")).alias("ts"),
        _member("type", "int").alias("event_type"), _member("source", "int").alias("source"),
        F.when(F.col("event").isNull(), F.coalesce("element", "value")).when(has_data, payload).alias("payload"), reason.alias("reject_reason"))


def load_recordings(spark: SparkSession, path: str, out: str, whole_files: bool = False) -> DataFrame:
    """Loads recordings into the table `<out>/events` and their malformed events into `<out>/rejected`; returns both.

    Files hold an array on each line, or one in all with `whole_files`. A task must hold one array.
    """
    typed = typed_events(spark.read.text(path, wholetext=whole_files))
    typed.where(F.col("reject_reason").isNull()).drop("reject_reason").write.parquet(f"{out}/events")
    typed.where(F.col("reject_reason").isNotNull()).write.parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/events").withColumn("reject_reason", F.lit(None).cast("string")).unionByName(
        spark.read.parquet(f"{out}/rejected"))
