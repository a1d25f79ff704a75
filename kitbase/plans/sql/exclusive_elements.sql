WITH latest AS (
  SELECT set_num, id FROM inventories WHERE set_num IS NOT NULL AND version IS NOT NULL
  QUALIFY version = max(version) OVER (PARTITION BY set_num)
),
elements AS (
  SELECT DISTINCT l.set_num, p.part_num, p.color_id
  FROM latest l JOIN inventory_parts p ON p.inventory_id = l.id WHERE p.is_spare = false
),
shared AS (SELECT *, count(*) OVER (PARTITION BY part_num, color_id) AS n_sets FROM elements)
SELECT set_num, count(*) AS n_elements, count(*) FILTER (n_sets = 1) AS exclusive_elements,
       count(*) FILTER (n_sets = 1) / count(*) AS exclusive_share
FROM shared GROUP BY set_num
