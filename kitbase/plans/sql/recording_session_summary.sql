WITH ev AS (SELECT DISTINCT event_id, session_id, ts, event_type, source FROM recording_events)
SELECT session_id, count(*) AS n_events, min(ts) AS first_ts, max(ts) AS last_ts,
  (epoch_us(max(ts)) - epoch_us(min(ts))) // 1000 AS duration_ms,
  count(*) FILTER (WHERE event_type = 3 AND source = 5) AS n_inputs,
  count(*) FILTER (WHERE event_type = 2) AS n_snapshots
FROM ev GROUP BY session_id
