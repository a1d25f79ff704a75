SELECT event_id, session_id, ts, event_type, source, payload FROM recording_events WHERE ts < TIMESTAMP '2026-09-01 00:00:00' OR ts > TIMESTAMP '2026-09-30 23:59:59.999999'
