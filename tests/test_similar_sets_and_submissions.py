"""Similar sets and form submissions against plain Python versions, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from kitbase.operators import events


def _brute_force(bills, least, most):
    found = []
    for a, own in bills.items():
        near = []
        for b, other in bills.items():
            common = sum(min(own.get(e, 0), other.get(e, 0)) for e in own)
            if a != b and common and common / (sum(own.values()) + sum(other.values()) - common) >= least:
                near.append((-common / (sum(own.values()) + sum(other.values()) - common), b))
        found += [(a, rank, b, -s) for rank, (s, b) in enumerate(sorted(near)[:most], 1)]
    return sorted(found)


def _walk(steps):
    attempts, now = [], None
    for event_id, ts, tag in sorted(steps, key=lambda s: (s[1], s[0])):
        if now is None:
            if tag == "form_submit":
                now = [event_id, ts, None, "open", 0, 0]
                attempts.append(now)
        elif tag in ("form_submit", "error"):
            now[4 if tag == "form_submit" else 5] += 1
        elif tag in events.OUTCOMES:
            now[2:4] = ts, events.OUTCOMES[tag]
            now = None
    return attempts


def test_submissions_that_last_for_hours(spark):
    rng, start = random.Random(2), dt.datetime(2026, 1, 1)
    tags = ["form_submit", "error", "error", "chart_render", "page_load", "other", None]
    sessions = {s: [] for s in range(4)}
    for event_id in range(1200):
        # Made-up steps; the first session holds most of them, several hours apart and some at the same time.
        session = 0 if rng.random() < 0.7 else rng.randint(1, 3)
        sessions[session].append((event_id, start + dt.timedelta(minutes=30 * rng.randint(0, 900)), rng.choice(tags)))
    rows = [(e, s, ts, 5, None, '{"tag":"%s"}' % tag if tag else "{}") for s, steps in sessions.items() for e, ts, tag in steps]
    rows += rows[:50] + [(9999, 0, start, 3, 5, '{"tag":"form_submit"}')]
    recorded = spark.createDataFrame(rows, "event_id long, session_id long, ts timestamp_ntz, event_type int, source int, payload string")
    want = sorted((s, *a) for s, steps in sessions.items() for a in _walk(steps))
    assert sorted(map(tuple, events.submission_attempts(recorded).collect())) == want
    assert events.submission_attempts(recorded.limit(0)).count() == 0
