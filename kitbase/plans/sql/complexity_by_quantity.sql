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
pieces AS (
  SELECT l.set_num, CAST(coalesce(sum(p.quantity), 0) AS BIGINT) AS q
  FROM latest l JOIN inventory_parts p ON p.inventory_id = l.inventory_id WHERE p.is_spare = false GROUP BY l.set_num
),
both_scores AS (
  SELECT s.*, p.q, round(p.q / nullif(avg(p.q) OVER (PARTITION BY s.theme_id), 0) * (1 + ln(1 + s.unique_colors)), 4) AS qs
  FROM score s JOIN pieces p ON p.set_num = s.set_num
)
SELECT set_num, theme_id, set_complexity_score, q AS non_spare_quantity, qs AS quantity_score,
       (set_complexity_score > 1.5) <> coalesce(qs > 1.5, false) AS standing_changed
FROM both_scores
