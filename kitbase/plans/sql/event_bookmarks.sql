WITH starts AS (SELECT session_id, min(ts) AS s FROM recording_events GROUP BY session_id),
marks AS (SELECT DISTINCT event_id, session_id, ts, event_type, payload FROM recording_events WHERE event_type IN (2, 4, 5))
SELECT m.session_id, m.event_id, m.ts,
  CASE m.event_type WHEN 2 THEN 'snapshot' WHEN 4 THEN 'navigation' ELSE 'custom' END AS kind,
  CASE WHEN m.event_type = 5 THEN json_extract_string(m.payload, '$.tag') END AS tag,
  (epoch_us(m.ts) - epoch_us(st.s)) // 1000 AS offset_ms
FROM marks m JOIN starts st ON st.session_id = m.session_id
