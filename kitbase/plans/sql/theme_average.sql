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
)
SELECT theme_id, count(*) AS n_sets, avg(non_spare_parts) AS avg_non_spare_parts FROM themed GROUP BY theme_id
