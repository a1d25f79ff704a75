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
newest AS (SELECT inventory_id, max(batch_id) AS b FROM valid GROUP BY inventory_id),
merged AS (
  SELECT inventory_id, part_num, color_id, quantity, is_spare FROM inventory_parts
  WHERE inventory_id NOT IN (SELECT inventory_id FROM newest)
  UNION ALL
  SELECT v.inventory_id, v.part_num, v.color_id, v.quantity, v.is_spare
  FROM valid v JOIN newest n ON n.inventory_id = v.inventory_id AND v.batch_id = n.b
),
top AS (
  SELECT set_num, max(version) AS v FROM inventories
  WHERE set_num IS NOT NULL AND version IS NOT NULL GROUP BY set_num
),
latest AS (
  SELECT i.set_num, i.id AS inventory_id
  FROM inventories i JOIN top t ON i.set_num = t.set_num AND i.version = t.v
),
counts AS (
  SELECT l.set_num, count(*) AS non_spare_parts, count(DISTINCT p.color_id) AS unique_colors
  FROM latest l JOIN merged p ON p.inventory_id = l.inventory_id
  WHERE p.is_spare = false GROUP BY l.set_num
),
themed AS (
  SELECT c.*, b.theme_id FROM counts c JOIN brick_sets b ON b.set_num = c.set_num WHERE b.theme_id IS NOT NULL
),
means AS (SELECT theme_id, sum(non_spare_parts) AS s, count(*) AS n FROM themed GROUP BY theme_id),
score AS (
  SELECT t.set_num, t.theme_id, t.non_spare_parts, t.unique_colors,
         ((200 * m.s + m.n) // (2 * m.n)) / 100.0 AS avg_non_spare_parts_by_theme,
         round(t.non_spare_parts / (m.s / m.n) * (1 + ln(1 + t.unique_colors)), 4) AS set_complexity_score
  FROM themed t JOIN means m ON t.theme_id = m.theme_id
)
SELECT * FROM score
