SELECT event_id, session_id, ts, event_type, source, payload FROM recording_events
UNION ALL
SELECT CAST(NULL AS BIGINT), session_id, min(ts) + INTERVAL 1 SECOND, 5, CAST(NULL AS INTEGER), '{"tag":"injected"}'
FROM recording_events GROUP BY session_id
