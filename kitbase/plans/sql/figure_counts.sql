WITH top AS (
  SELECT set_num, max(version) AS v FROM inventories
  WHERE set_num IS NOT NULL AND version IS NOT NULL GROUP BY set_num
),
latest AS (
  SELECT i.set_num, i.id AS inventory_id
  FROM inventories i JOIN top t ON i.set_num = t.set_num AND i.version = t.v
),
figs AS (
  SELECT l.set_num, CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS total_figures
  FROM latest l LEFT JOIN inventory_minifigs f ON f.inventory_id = l.inventory_id GROUP BY l.set_num
)
SELECT * FROM figs
