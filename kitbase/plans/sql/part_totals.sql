WITH top AS (
  SELECT set_num, max(version) AS v FROM inventories
  WHERE set_num IS NOT NULL AND version IS NOT NULL GROUP BY set_num
),
latest AS (
  SELECT i.set_num, i.id AS inventory_id
  FROM inventories i JOIN top t ON i.set_num = t.set_num AND i.version = t.v
)
SELECT l.set_num,
       CAST(coalesce(sum(p.quantity) FILTER (WHERE p.is_spare = false), 0) AS BIGINT) AS non_spare_quantity,
       CAST(coalesce(sum(p.quantity) FILTER (WHERE p.is_spare = true), 0) AS BIGINT) AS spare_quantity,
       CASE WHEN coalesce(sum(p.quantity) FILTER (WHERE p.is_spare = false), 0) <> 0 THEN
         coalesce(sum(p.quantity) FILTER (WHERE p.is_spare = true), 0) / sum(p.quantity) FILTER (WHERE p.is_spare = false)
       END AS spare_inflation
FROM latest l JOIN inventory_parts p ON p.inventory_id = l.inventory_id GROUP BY l.set_num
