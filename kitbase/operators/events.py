"""Editing and summarising recorded browser sessions.

A recording is a table of events `(event_id, session_id, ts, event_type,
source, payload)`; rows equal in `event_id` are copies of one delivery. Edits
are row-wise projections or filters (no shuffle), except where a session-level
value is needed: that comes from a grouped aggregate joined back on
`session_id`, which stays balanced when one session holds a large share of
all events.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitbase.functions.redaction import PATTERNS, redact_payload
from kitbase.functions.timestamps import ntz

EVENT_COLUMNS = ("event_id", "session_id", "ts", "event_type", "source", "payload")
# Event types of the recording format.
FULL_SNAPSHOT, INCREMENTAL, META, CUSTOM = 2, 3, 4, 5
# Incremental source of text input.
INPUT_SOURCE = 5
# Kind labels of bookmarked event types.
BOOKMARK_KINDS = {FULL_SNAPSHOT: "snapshot", META: "navigation", CUSTOM: "custom"}


def redact_events(events: DataFrame, patterns: Sequence[str] = PATTERNS) -> DataFrame:
    return events.select(*[redact_payload(F.col(c), patterns).alias(c) if c == "payload" else c for c in EVENT_COLUMNS])


def cut_events(events: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Events outside [start, end], both ends inclusive."""
    ts = F.col("ts")
    return events.where((ts < ntz(start)) | (ts > ntz(end))).select(*EVENT_COLUMNS)


def session_starts(events: DataFrame) -> DataFrame:
    return events.groupBy("session_id").agg(F.min("ts").alias("session_start"))


def inject_events(events: DataFrame, payload: str = '{"tag":"injected"}', delay_seconds: int = 1) -> DataFrame:
    """All events plus one custom marker per session, `delay_seconds` after the session start."""
    markers = session_starts(events).select(
        F.lit(None).cast("bigint").alias("event_id"),
        "session_id",
        (F.col("session_start") + F.make_dt_interval(secs=F.lit(delay_seconds))).alias("ts"),
        F.lit(CUSTOM).cast("int").alias("event_type"),
        F.lit(None).cast("int").alias("source"),
        F.lit(payload).alias("payload"),
    )
    return events.select(*EVENT_COLUMNS).unionByName(markers)


def add_events(events: DataFrame, added: DataFrame) -> DataFrame:
    """All events plus custom ones at given times of their sessions.

    `added` has (session_id, seconds, payload), with the seconds since the session's start; a NULL session_id stands for
    every session. Events for sessions that were never recorded are left out.
    """
    starts = session_starts(events)
    own = added.where(F.col("session_id").isNotNull()).join(starts, "session_id")
    # What goes into every session is a short script, and each session takes all of it.
    script = added.where(F.col("session_id").isNull()).agg(F.collect_list(F.struct("seconds", "payload")).alias("script"))
    shared = starts.withColumn("e", F.explode(script.scalar())).select("session_id", "e.seconds", "e.payload", "session_start")
    placed = own.select("session_id", "seconds", "payload", "session_start").unionByName(shared).select(
        F.lit(None).cast("bigint").alias("event_id"), "session_id",
        F.timestamp_add("MICROSECOND", F.round(F.col("seconds") * 1_000_000).cast("bigint"), F.col("session_start")).alias("ts"),
        F.lit(CUSTOM).cast("int").alias("event_type"), F.lit(None).cast("int").alias("source"), "payload")
    return events.select(*EVENT_COLUMNS).unionByName(placed)


def retime_events(events: DataFrame, start: dt.datetime, end: dt.datetime, speed: int = 2) -> DataFrame:
    """Divide the time gaps inside [start, end] by `speed`; later events move earlier by the time saved.

    Arithmetic is on whole microseconds, so the order of any two events is
    kept (ties can only appear inside the range).
    """
    s, e = ntz(start), ntz(end)
    ts = F.col("ts")
    span = F.timestamp_diff("MICROSECOND", s, e)
    saved = span - F.floor(span / F.lit(speed)).cast("bigint")
    inside = F.floor(F.timestamp_diff("MICROSECOND", s, ts) / F.lit(speed)).cast("bigint")
    new_ts = (
        F.when(ts < s, ts)
        .when(ts <= e, F.timestamp_add("MICROSECOND", inside, s))
        .otherwise(F.timestamp_add("MICROSECOND", -saved, ts))
    )
    return events.select(*[new_ts.alias("ts") if c == "ts" else c for c in EVENT_COLUMNS])


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id (copies of one delivery collapse)."""
    return events.dropDuplicates(["event_id"])


def event_bookmarks(events: DataFrame) -> DataFrame:
    """Snapshots, navigations and custom events with their millisecond offset from the session start."""
    kinds = F.col("event_type")
    kind = (
        F.when(kinds == FULL_SNAPSHOT, BOOKMARK_KINDS[FULL_SNAPSHOT])
        .when(kinds == META, BOOKMARK_KINDS[META])
        .when(kinds == CUSTOM, BOOKMARK_KINDS[CUSTOM])
    )
    # Only the short tag of a payload is shuffled.
    tag = F.when(kinds == CUSTOM, F.get_json_object("payload", "$.tag"))
    marks = distinct_events(events.where(kinds.isin(list(BOOKMARK_KINDS))).select(
        "session_id", "event_id", "ts", kind.alias("kind"), tag.alias("tag")))
    return marks.join(session_starts(events), "session_id").select(
        "session_id", "event_id", "ts", "kind", "tag",
        F.timestamp_diff("MILLISECOND", F.col("session_start"), F.col("ts")).alias("offset_ms"),
    )


def recording_session_summary(events: DataFrame) -> DataFrame:
    """Per session: distinct events, first and last time, duration, text inputs and full snapshots."""
    ev = distinct_events(events.select("event_id", "session_id", "ts", "event_type", "source"))
    out = ev.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_if((F.col("event_type") == INCREMENTAL) & (F.col("source") == INPUT_SOURCE)).cast("bigint").alias("n_inputs"),
        F.count_if(F.col("event_type") == FULL_SNAPSHOT).cast("bigint").alias("n_snapshots"),
    )
    return out.select(
        "session_id", "n_events", "first_ts", "last_ts",
        F.timestamp_diff("MILLISECOND", F.col("first_ts"), F.col("last_ts")).alias("duration_ms"),
        "n_inputs", "n_snapshots",
    )


def speed_up_waits(events: DataFrame, wait_seconds: int = 10, speed: int = 10) -> DataFrame:
    """Divide every gap of more than `wait_seconds` between a session's events by `speed`.

    Gaps are summed within each hour of a session first, then over its hours, so
    that the events of a long session are spread among tasks. Events without a
    time keep none.
    """
    epoch = ntz(dt.datetime(1970, 1, 1))
    gap = F.col("us") - F.col("previous")
    played = F.coalesce(F.when(gap > wait_seconds * 1_000_000, F.floor(gap / speed)).otherwise(gap), F.lit(0))
    times = events.where(F.col("ts").isNotNull()).select("session_id", "ts").distinct()
    times = times.withColumn("us", F.timestamp_diff("MICROSECOND", epoch, F.col("ts"))).withColumn(
        "hour", F.floor(F.col("us") / 3_600_000_000))
    in_hour = Window.partitionBy("session_id", "hour").orderBy("us")
    inside = times.withColumn("previous", F.lag("us").over(in_hour)).withColumn("played", F.sum(played).over(in_hour))

    by_hour = Window.partitionBy("session_id").orderBy("hour")
    hours = inside.groupBy("session_id", "hour").agg(
        F.min("us").alias("us"), F.max("us").alias("last"), F.max("played").alias("length"))
    hours = hours.withColumn("previous", F.lag("last").over(by_hour)).select(
        F.col("session_id").alias("s"), F.col("hour").alias("h"),
        (F.first("us").over(by_hour) + F.sum(played + F.col("length")).over(by_hour) - F.col("length")).alias("start"))
    moved = inside.join(hours, F.col("session_id").eqNullSafe(F.col("s")) & (F.col("hour") == F.col("h"))).select(
        "s", F.col("ts").alias("old_ts"), F.timestamp_add("MICROSECOND", F.col("start") + F.col("played"), epoch).alias("new_ts"))
    return events.join(moved, F.col("session_id").eqNullSafe(F.col("s")) & (F.col("ts") == F.col("old_ts")), "left").select(
        *[F.col("new_ts").alias("ts") if c == "ts" else c for c in EVENT_COLUMNS])


# Tags of the steps that make up a form submission: what opens it, what goes wrong, and how it can end.
SUBMIT, ERROR = "form_submit", "error"
OUTCOMES = {"chart_render": "solved", "page_load": "abandoned"}


def _latest(steps: DataFrame, value: Column, name: str, upto: int) -> DataFrame:
    """`steps` with the last non-null `value` of the session, up to the row itself (`upto` 0) or the one before it (-1).

    Values are carried within each hour of a session first, then over its hours, so that the steps of a long session
    are spread among tasks.
    """
    order = F.struct("ts", "event_id")
    steps = steps.withColumn("value", value)
    in_hour = Window.partitionBy("session_id", "hour").orderBy("ts", "event_id").rowsBetween(Window.unboundedPreceding, upto)
    earlier = Window.partitionBy("session_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = steps.groupBy("session_id", "hour").agg(F.max_by("value", F.when(F.col("value").isNotNull(), order)).alias("newest")).select(
        "session_id", "hour", F.last("newest", ignorenulls=True).over(earlier).alias("carried"))
    return steps.withColumn("here", F.last("value", ignorenulls=True).over(in_hour)).join(hours, ["session_id", "hour"]).withColumn(
        name, F.coalesce("here", "carried")).drop("value", "here", "carried")


def submission_attempts(events: DataFrame) -> DataFrame:
    """One row for each form submission: its first step, retries and errors, and how and when it ended.

    A submission is open after a submit step until the next step that ends it, so the latest of these steps tells
    whether one is open.
    """
    tag = F.get_json_object("payload", "$.tag")
    steps = distinct_events(events.where(F.col("event_type") == CUSTOM).select("session_id", "event_id", "ts", tag.alias("tag")).where(
        F.col("tag").isin(SUBMIT, ERROR, *OUTCOMES)))
    steps = steps.withColumn("hour", F.floor(F.timestamp_diff("SECOND", ntz(dt.datetime(1970, 1, 1)), F.col("ts")) / 3600))
    submits = F.col("tag") == SUBMIT
    known = _latest(steps, F.when(F.col("tag") != ERROR, submits), "was_open", -1).withColumn("was_open", F.coalesce("was_open", F.lit(False)))
    first = F.when(submits & ~F.col("was_open"), F.struct("event_id", F.col("ts").alias("started_at")))
    own = _latest(known, first, "attempt", 0).where(F.col("was_open") | submits)
    ends = F.col("tag").isin(*OUTCOMES)
    outcome = F.max(F.when(ends, F.col("tag")))
    return own.groupBy("session_id", "attempt").agg(
        F.max(F.when(ends, F.col("ts"))).alias("ended_at"),
        F.coalesce(*[F.when(outcome == tag, name) for tag, name in OUTCOMES.items()], F.lit("open")).alias("outcome"),
        F.count_if(submits & F.col("was_open")).alias("n_retries"), F.count_if(F.col("tag") == ERROR).alias("n_errors"),
    ).select("session_id", "attempt.event_id", "attempt.started_at", "ended_at", "outcome", "n_retries", "n_errors")
