WITH top AS (
  SELECT set_num, max(version) AS v FROM inventories
  WHERE set_num IS NOT NULL AND version IS NOT NULL GROUP BY set_num
),
latest AS (
  SELECT i.set_num, i.id AS inventory_id
  FROM inventories i JOIN top t ON i.set_num = t.set_num AND i.version = t.v
),
lines AS (SELECT p.part_num FROM latest l JOIN inventory_parts p ON p.inventory_id = l.inventory_id WHERE p.is_spare = false),
per_part AS (SELECT part_num, CAST(count(*) AS DOUBLE) AS est_lines FROM lines GROUP BY part_num)
SELECT part_num, est_lines, est_lines / (SELECT count(*) FROM lines) AS share FROM per_part
WHERE est_lines >= 0.01 * (SELECT count(*) FROM lines)
