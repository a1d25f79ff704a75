WITH top AS (
  SELECT set_num, max(version) AS v FROM inventories
  WHERE set_num IS NOT NULL AND version IS NOT NULL GROUP BY set_num
),
latest AS (
  SELECT i.set_num, i.id AS inventory_id
  FROM inventories i JOIN top t ON i.set_num = t.set_num AND i.version = t.v
),
counts AS (
  SELECT l.set_num, count(*) AS non_spare_parts, count(DISTINCT p.color_id) AS unique_colors
  FROM latest l JOIN inventory_parts p ON p.inventory_id = l.inventory_id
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
),
b AS (SELECT CASE WHEN set_complexity_score < 0 THEN 0 WHEN set_complexity_score >= 5 THEN 11
                  ELSE CAST(floor(set_complexity_score * 2) AS INTEGER) + 1 END AS bucket FROM score),
frame AS (SELECT CAST(range AS INTEGER) AS bucket FROM range(12))
SELECT f.bucket, CASE WHEN f.bucket > 0 THEN (f.bucket - 1) * 0.5 END AS lower,
       CASE WHEN f.bucket <= 10 THEN f.bucket * 0.5 END AS upper,
       CAST(count(b.bucket) AS BIGINT) AS n_sets
FROM frame f LEFT JOIN b ON b.bucket = f.bucket GROUP BY f.bucket
