"""Raw recordings: malformed events, other members, and arrays over several lines. All events are made up."""

from __future__ import annotations

import datetime as dt

from kitbase.sources.recordings import load_recordings

GOOD = '{"type": 3, "event_id": 5, "session_id": 9, "timestamp": 1000001, "more": [1], "source": 2, "data": {"b": 1, "a": "x\\"y"}}'
AT = dt.datetime(1970, 1, 1, 0, 0, 1, 1)


def _loaded(spark, folder, text, **options):
    (folder / "raw.json").write_text(text)
    return sorted(map(tuple, load_recordings(spark, str(folder / "raw.json"), str(folder / "out"), **options).collect()), key=repr)


def test_malformed_events_leave_their_neighbours(spark, tmp_path):
    bad = ['{"type": 7, "event_id": 1, "data": "x"}', '{"type": "3", "event_id": 2, "data": "x"}', '{"type": 1.5, "event_id": 3, "data": {}}',
           '{"event_id": 4, "data": {}}', '{"type": 0, "event_id": 6}', '{"type": 0, "event_id": 7, "data": null}', "17", '"text"']
    rows = _loaded(spark, tmp_path, f"[{GOOD}, {', '.join(bad)}, {GOOD}]\n[]\n[{{broken\n")
    good = [r for r in rows if r[6] is None]
    assert good == [(5, 9, AT, 3, 2, '{"a":"x\\"y","b":1}', None)] * 2
    reasons = {r[0]: r[6] for r in rows if r[0] in (1, 2, 3, 4, 6, 7)}
    assert reasons == {1: "type", 2: "type", 3: "type", 4: "type", 6: "data", 7: "data"}
    assert any(r[5] == "[{broken" and r[6] == "type" for r in rows)
    assert (tmp_path / "out" / "events").exists() and (tmp_path / "out" / "rejected").exists()


def test_one_array_in_a_file(spark, tmp_path):
    rows = _loaded(spark, tmp_path, "[\n" + GOOD.replace(",", ",\n") + ",\n" + GOOD + "\n]", whole_files=True)
    assert [r[0] for r in rows] == [5, 5] and {r[6] for r in rows} == {None}
