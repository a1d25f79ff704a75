WITH steps AS (
  SELECT DISTINCT session_id, event_id, ts, json_extract_string(payload, '$.tag') AS tag
  FROM recording_events WHERE event_type = 5
),
turns AS (
  SELECT *, tag = 'form_submit' AS submits, lag(tag) OVER (PARTITION BY session_id ORDER BY ts, event_id) AS before
  FROM steps WHERE tag IN ('form_submit', 'chart_render', 'page_load')
),
openings AS (
  SELECT session_id, event_id, ts, lead(ts) OVER w AS next_ts, lead(event_id) OVER w AS next_id
  FROM turns WHERE submits AND before IS DISTINCT FROM 'form_submit'
  WINDOW w AS (PARTITION BY session_id ORDER BY ts, event_id)
),
ends AS (
  SELECT session_id, event_id, ts, tag FROM turns WHERE NOT submits AND before = 'form_submit'
),
attempts AS (
  SELECT o.session_id, o.event_id, o.ts, e.ts AS ended_at, e.event_id AS end_id, e.tag
  FROM openings o LEFT JOIN ends e ON e.session_id = o.session_id AND (e.ts, e.event_id) > (o.ts, o.event_id)
    AND (o.next_ts IS NULL OR (e.ts, e.event_id) < (o.next_ts, o.next_id))
)
SELECT a.session_id, a.event_id, a.ts AS started_at, a.ended_at,
  CASE a.tag WHEN 'chart_render' THEN 'solved' WHEN 'page_load' THEN 'abandoned' ELSE 'open' END AS outcome,
  count(*) FILTER (WHERE s.tag = 'form_submit') AS n_retries, count(*) FILTER (WHERE s.tag = 'error') AS n_errors
FROM attempts a LEFT JOIN steps s ON s.session_id = a.session_id AND (s.ts, s.event_id) > (a.ts, a.event_id)
  AND (a.ended_at IS NULL OR (s.ts, s.event_id) < (a.ended_at, a.end_id))
GROUP BY a.session_id, a.event_id, a.ts, a.ended_at, a.tag
