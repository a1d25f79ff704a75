WITH top AS (
  SELECT set_num, max(version) AS v FROM inventories
  WHERE set_num IS NOT NULL AND version IS NOT NULL GROUP BY set_num
),
latest AS (
  SELECT i.set_num, i.id AS inventory_id
  FROM inventories i JOIN top t ON i.set_num = t.set_num AND i.version = t.v
)
SELECT l.set_num, count(*) AS non_spare_parts,
       count(*) FILTER (WHERE p.part_num IN (SELECT part_num FROM parts WHERE part_material IS NOT NULL AND part_material <> 'Plastic')) AS non_plastic_lines,
       count(*) FILTER (WHERE p.part_num IN (SELECT part_num FROM parts WHERE part_material IS NOT NULL AND part_material <> 'Plastic')) / count(*) AS non_plastic_share
FROM latest l JOIN inventory_parts p ON p.inventory_id = l.inventory_id WHERE p.is_spare = false GROUP BY l.set_num
