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
weeks AS (SELECT 0 AS week UNION ALL SELECT DISTINCT batch_id FROM valid),
ranked AS (SELECT week, row_number() OVER (ORDER BY week) AS nth FROM weeks),
top AS (
  SELECT set_num, max(version) AS v FROM inventories
  WHERE set_num IS NOT NULL AND version IS NOT NULL GROUP BY set_num
),
latest AS (SELECT i.set_num, i.id AS inventory_id FROM inventories i JOIN top t ON i.set_num = t.set_num AND i.version = t.v),
listed AS (SELECT DISTINCT inventory_id, batch_id FROM valid),
-- Every current inventory after every week, with the newest listing up to then.
holding AS (
  SELECT l.set_num, l.inventory_id, r.nth, r.week,
         (SELECT max(batch_id) FROM listed x WHERE x.inventory_id = l.inventory_id AND x.batch_id <= r.week) AS b
  FROM latest l, ranked r
),
lines AS (
  SELECT h.set_num, h.nth, h.week, p.color_id FROM inventory_parts p
  JOIN holding h ON h.inventory_id = p.inventory_id AND h.b IS NULL WHERE p.is_spare = false
  UNION ALL
  SELECT h.set_num, h.nth, h.week, v.color_id FROM valid v
  JOIN holding h ON h.inventory_id = v.inventory_id AND h.b = v.batch_id WHERE v.is_spare = false
),
themed AS (
  SELECT l.nth, l.week, l.set_num, b.theme_id, count(*) AS n, count(DISTINCT l.color_id) AS colours
  FROM lines l JOIN brick_sets b ON b.set_num = l.set_num WHERE b.theme_id IS NOT NULL GROUP BY ALL
),
means AS (SELECT nth, theme_id, sum(n) / count(*) AS m FROM themed GROUP BY ALL),
scores AS (
  SELECT t.nth, t.week, t.set_num, round(t.n / m.m * (1 + ln(1 + t.colours)), 4) AS score
  FROM themed t JOIN means m ON m.nth = t.nth AND m.theme_id = t.theme_id
),
both_sides AS (
  SELECT coalesce(new.nth, old.nth + 1) AS nth, coalesce(new.set_num, old.set_num) AS set_num, old.score AS old_score, new.score AS new_score
  FROM scores new FULL JOIN scores old ON old.set_num = new.set_num AND old.nth + 1 = new.nth
)
SELECT CAST(r.week AS INTEGER) AS batch_id, s.set_num, coalesce(s.new_score > 1.5, false) AS now_complex, s.old_score, s.new_score
FROM both_sides s JOIN ranked r ON r.nth = s.nth
WHERE r.week > 0 AND coalesce(s.new_score > 1.5, false) <> coalesce(s.old_score > 1.5, false)
