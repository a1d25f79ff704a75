WITH feed_rows AS (SELECT DISTINCT * FROM inventory_feed),
validated AS (
  SELECT batch_id, line_no, received_at,
    trim(inventory_id, ' ') AS inv, trim(part_num, ' ') AS part, trim(color_id, ' ') AS col,
    trim(quantity, ' ') AS qty, is_spare AS spare
  FROM feed_rows
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(inv, '[0-9]+') THEN TRY_CAST(inv AS BIGINT) END AS inv_v,
    CASE WHEN regexp_full_match(col, '-?[0-9]+') THEN TRY_CAST(col AS BIGINT) END AS col_v,
    CASE WHEN regexp_full_match(qty, '[0-9]+') THEN TRY_CAST(qty AS INTEGER) END AS qty_v
  FROM validated
),
checked AS (
  SELECT *,
    CASE WHEN inv_v IS NULL THEN 'inventory_id'
         WHEN part IS NULL OR part = '' THEN 'part_num'
         WHEN NOT (col IS NULL OR col = '' OR col_v IS NOT NULL) THEN 'color_id'
         WHEN qty_v IS NULL OR qty_v < 1 THEN 'quantity'
         WHEN NOT (spare IS NULL OR spare IN ('t', 'f', '')) THEN 'is_spare' END AS reject_reason
  FROM typed
),
result AS (
  SELECT batch_id, line_no, received_at,
    CASE WHEN reject_reason IS NULL THEN inv_v END AS inventory_id,
    CASE WHEN reject_reason IS NULL THEN part END AS part_num,
    CASE WHEN reject_reason IS NULL THEN col_v END AS color_id,
    CASE WHEN reject_reason IS NULL THEN qty_v END AS quantity,
    CASE WHEN reject_reason IS NULL THEN (CASE spare WHEN 't' THEN true WHEN 'f' THEN false END) END AS is_spare,
    reject_reason
  FROM checked
),
valid AS (SELECT * FROM result WHERE reject_reason IS NULL),
listed AS (SELECT DISTINCT inventory_id, batch_id FROM valid),
weeks AS (SELECT 0 AS week UNION ALL SELECT DISTINCT batch_id FROM valid),
ranked AS (SELECT week, row_number() OVER (ORDER BY week) AS nth, lead(week) OVER (ORDER BY week) AS next_week FROM weeks),
-- The lines of every inventory after every week, by the newest listing up to then.
holding AS (
  SELECT i.inventory_id, r.week, r.nth, r.next_week, (SELECT max(batch_id) FROM listed l WHERE l.inventory_id = i.inventory_id AND l.batch_id <= r.week) AS b
  FROM (SELECT inventory_id FROM inventory_parts UNION SELECT inventory_id FROM listed) i, ranked r
),
lines AS (
  SELECT p.*, h.week, h.nth, h.next_week FROM inventory_parts p JOIN holding h ON h.inventory_id = p.inventory_id AND h.b IS NULL
  UNION ALL
  SELECT v.inventory_id, v.part_num, v.color_id, v.quantity, v.is_spare, h.week, h.nth, h.next_week
  FROM valid v JOIN holding h ON h.inventory_id = v.inventory_id AND h.b = v.batch_id
),
counted AS (SELECT *, count(*) AS n_copies FROM lines GROUP BY ALL),
stretches AS (
  SELECT *, nth - row_number() OVER (PARTITION BY inventory_id, part_num, color_id, quantity, is_spare, n_copies ORDER BY nth) AS stretch
  FROM counted
)
SELECT inventory_id, part_num, color_id, quantity, is_spare, n_copies,
       CAST(nullif(min(week), 0) AS INTEGER) AS from_batch,
       CAST(CASE WHEN max(week) < (SELECT max(week) FROM weeks) THEN max(next_week) END AS INTEGER) AS to_batch
FROM stretches GROUP BY inventory_id, part_num, color_id, quantity, is_spare, n_copies, stretch
