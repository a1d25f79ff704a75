-- Inventories at their set's highest non-null version, ties kept.
WITH top AS (
  SELECT set_num, max(version) AS v FROM inventories
  WHERE set_num IS NOT NULL AND version IS NOT NULL GROUP BY set_num
)
SELECT i.set_num, i.id AS inventory_id
FROM inventories i JOIN top t ON i.set_num = t.set_num AND i.version = t.v
