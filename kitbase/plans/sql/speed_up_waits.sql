WITH times AS (SELECT DISTINCT session_id, ts FROM recording_events WHERE ts IS NOT NULL),
gaps AS (SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY session_id ORDER BY ts) AS gap FROM times),
moved AS (
  SELECT session_id, ts, make_timestamp(CAST(epoch_us(min(ts) OVER (PARTITION BY session_id))
    + sum(coalesce(CASE WHEN gap > 10000000 THEN gap // 10 ELSE gap END, 0)) OVER (PARTITION BY session_id ORDER BY ts) AS BIGINT)) AS new_ts
  FROM gaps
)
SELECT e.event_id, e.session_id, m.new_ts AS ts, e.event_type, e.source, e.payload
FROM recording_events e LEFT JOIN moved m ON e.session_id IS NOT DISTINCT FROM m.session_id AND e.ts = m.ts
