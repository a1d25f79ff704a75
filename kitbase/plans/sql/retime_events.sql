SELECT event_id, session_id,
  CASE WHEN ts < TIMESTAMP '2026-10-01 00:00:00' THEN ts
       WHEN ts <= TIMESTAMP '2026-10-08 00:00:00' THEN
         make_timestamp(epoch_us(TIMESTAMP '2026-10-01 00:00:00') + (epoch_us(ts) - epoch_us(TIMESTAMP '2026-10-01 00:00:00')) // 2)
       ELSE ts - INTERVAL 84 HOUR END AS ts,
  event_type, source, payload
FROM recording_events
