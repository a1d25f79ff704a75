"""Recording edits: redaction against a plain-Python version, cutting, retiming, bookmarks."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from kitbase.functions import redaction
from kitbase.operators import events
from kitbase.schemas import SCHEMAS
from kitbase.sources.tables import read_table


def python_redact(payload):
    """Plain-Python statement of the masking rules, applied in the same order."""
    if payload is None:
        return None
    out = payload
    if redaction.PASSWORD_MARKER in out:
        out = re.sub(r'("text"\s*:\s*")(?:[^"\\]|\\.)*(")', r"\1[REDACTED]\2", out)
    for pattern in (redaction.EMAIL_PATTERN, redaction.TOKEN_PATTERN, redaction.CARD_PATTERN):
        out = re.sub(pattern, "[REDACTED]", out)
    return out


# Made-up payloads for the test: invented addresses, a fake password, token and card numbers.
PAYLOADS = [
    '{"source":5,"text":"ana.lima@example.org","isChecked":false}',
    '{"source":5,"attr":"password","text":"Hunter2!pw","isChecked":false}',
    '{"source":5,"attr":"password","text":"with \\"quote\\" inside"}',
    '{"source":5,"text":"tok_0f5ea5ce208bf269962fb802ec5ae5f0 and more"}',
    '{"text":"4600 6984 6848 1921"}',
    '{"text":"4600-6984-6848-1921"}',
    '{"text":"4600698468481921"}',
    '{"text":"12345678901234567890"}',
    '{"text":"call 555 1234, nothing secret"}',
    '{"text":"two: a@b.co and c.d+e@mail.example.net"}',
    None,
]


def test_redaction_matches_plain_python_on_made_up_payloads(spark):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(PAYLOADS)], "i int, payload string")
    got = {r.i: r.red for r in df.select("i", redaction.redact_payload(F.col("payload")).alias("red")).collect()}
    assert got == {i: python_redact(p) for i, p in enumerate(PAYLOADS)}
    assert got[0] == '{"source":5,"text":"[REDACTED]","isChecked":false}'
    assert got[1] == '{"source":5,"attr":"password","text":"[REDACTED]","isChecked":false}'
    assert got[4] == '{"text":"[REDACTED]"}' and got[6] == '{"text":"[REDACTED]"}'
    assert got[7] == PAYLOADS[7] and got[8] == PAYLOADS[8] and got[10] is None


def test_redaction_is_idempotent_and_matches_python_on_the_recordings(spark, data_root):
    rec = read_table(spark, f"{data_root}/sf0.001", "recording_events")
    once = events.redact_events(rec)
    twice = events.redact_events(once)
    assert once.exceptAll(twice).count() == 0
    pdf = rec.select("event_id", "payload").toPandas()
    want = sorted((int(e), python_redact(p)) for e, p in zip(pdf.event_id, pdf.payload))
    got = sorted((r.event_id, r.payload) for r in once.select("event_id", "payload").collect())
    assert got == want
    assert rec.count() == once.count()


def _events(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["recording_events"])


def test_cut_is_inclusive_at_both_ends(spark):
    t = dt.datetime
    rows = [(1, 1, t(2026, 8, 31, 23, 59, 59), 3, 1, None), (2, 1, t(2026, 9, 1), 3, 1, None),
            (3, 1, t(2026, 9, 30, 23, 59, 59, 999999), 3, 1, None), (4, 1, t(2026, 10, 1), 3, 1, None)]
    out = events.cut_events(_events(spark, rows), t(2026, 9, 1), t(2026, 9, 30, 23, 59, 59, 999999))
    assert sorted(r.event_id for r in out.collect()) == [1, 4]


def test_retime_halves_gaps_inside_and_shifts_later_events(spark):
    t = dt.datetime
    s, e = t(2026, 10, 1), t(2026, 10, 8)
    rows = [(1, 1, t(2026, 9, 30), 3, 1, None), (2, 1, s, 3, 1, None), (3, 1, t(2026, 10, 1, 0, 0, 0, 3), 3, 1, None),
            (4, 1, t(2026, 10, 3), 3, 1, None), (5, 1, e, 3, 1, None), (6, 1, t(2026, 10, 9), 3, 1, None)]
    out = {r.event_id: r.ts for r in events.retime_events(_events(spark, rows), s, e, 2).collect()}
    assert out[1] == t(2026, 9, 30) and out[2] == s
    assert out[3] == t(2026, 10, 1, 0, 0, 0, 1)
    assert out[4] == t(2026, 10, 2)
    assert out[5] == t(2026, 10, 4, 12)
    assert out[6] == t(2026, 10, 5, 12)
    assert events.retime_events(_events(spark, rows), s, e, 2).schema["ts"].dataType.simpleString() == "timestamp_ntz"


def test_bookmarks_and_summary_collapse_copies(spark):
    t = dt.datetime
    rows = [(1, 7, t(2026, 6, 1, 10), 0, None, None), (2, 7, t(2026, 6, 1, 10, 0, 1, 500), 2, None, "<html/>"),
            (2, 7, t(2026, 6, 1, 10, 0, 1, 500), 2, None, "<html/>"), (3, 7, t(2026, 6, 1, 10, 0, 2), 5, None,
                                                                         '{"tag":"page_load"}'),
            (4, 7, t(2026, 6, 1, 10, 0, 3), 3, 5, '{"text":"x"}'), (5, 7, t(2026, 6, 1, 10, 0, 4), 4, None, None)]
    marks = {r.event_id: (r.kind, r.tag, r.offset_ms) for r in events.event_bookmarks(_events(spark, rows)).collect()}
    assert marks == {2: ("snapshot", None, 1000), 3: ("custom", "page_load", 2000), 5: ("navigation", None, 4000)}
    summary = events.recording_session_summary(_events(spark, rows)).collect()[0]
    assert (summary.n_events, summary.duration_ms, summary.n_inputs, summary.n_snapshots) == (5, 4000, 1, 1)


def test_inject_adds_one_marker_per_session(spark):
    t = dt.datetime
    rows = [(1, 7, t(2026, 6, 1, 10), 0, None, None), (2, 8, t(2026, 6, 2), 2, None, None),
            (3, 8, t(2026, 6, 1), 2, None, None)]
    out = events.inject_events(_events(spark, rows))
    markers = {r.session_id: r.ts for r in out.where(F.col("event_id").isNull()).collect()}
    assert markers == {7: t(2026, 6, 1, 10, 0, 1), 8: t(2026, 6, 1, 0, 0, 1)}
    assert out.count() == 5
