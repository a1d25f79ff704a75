SELECT 'duplicate' AS check_kind, 'brick_sets' AS table_name, 'set_num' AS column_name,
  CAST(coalesce(sum(n), 0) AS BIGINT) AS bad_rows, count(*) AS bad_keys
FROM (SELECT set_num, count(*) AS n FROM brick_sets WHERE set_num IS NOT NULL GROUP BY set_num HAVING count(*) > 1)
UNION ALL
SELECT 'duplicate' AS check_kind, 'themes' AS table_name, 'id' AS column_name,
  CAST(coalesce(sum(n), 0) AS BIGINT) AS bad_rows, count(*) AS bad_keys
FROM (SELECT id, count(*) AS n FROM themes WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'duplicate' AS check_kind, 'parts' AS table_name, 'part_num' AS column_name,
  CAST(coalesce(sum(n), 0) AS BIGINT) AS bad_rows, count(*) AS bad_keys
FROM (SELECT part_num, count(*) AS n FROM parts WHERE part_num IS NOT NULL GROUP BY part_num HAVING count(*) > 1)
UNION ALL
SELECT 'duplicate' AS check_kind, 'colors' AS table_name, 'id' AS column_name,
  CAST(coalesce(sum(n), 0) AS BIGINT) AS bad_rows, count(*) AS bad_keys
FROM (SELECT id, count(*) AS n FROM colors WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'duplicate' AS check_kind, 'inventories' AS table_name, 'id' AS column_name,
  CAST(coalesce(sum(n), 0) AS BIGINT) AS bad_rows, count(*) AS bad_keys
FROM (SELECT id, count(*) AS n FROM inventories WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'duplicate' AS check_kind, 'minifigs' AS table_name, 'fig_num' AS column_name,
  CAST(coalesce(sum(n), 0) AS BIGINT) AS bad_rows, count(*) AS bad_keys
FROM (SELECT fig_num, count(*) AS n FROM minifigs WHERE fig_num IS NOT NULL GROUP BY fig_num HAVING count(*) > 1)
UNION ALL
SELECT 'orphan', 'brick_sets', 'theme_id', count(*), count(DISTINCT theme_id)
FROM brick_sets WHERE theme_id IS NOT NULL AND theme_id NOT IN (SELECT id FROM themes WHERE id IS NOT NULL)
UNION ALL
SELECT 'orphan', 'themes', 'parent_id', count(*), count(DISTINCT parent_id)
FROM themes WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT id FROM themes WHERE id IS NOT NULL)
UNION ALL
SELECT 'orphan', 'inventories', 'set_num', count(*), count(DISTINCT set_num)
FROM inventories WHERE set_num IS NOT NULL AND set_num NOT IN (SELECT set_num FROM brick_sets WHERE set_num IS NOT NULL)
UNION ALL
SELECT 'orphan', 'set_prices', 'set_num', count(*), count(DISTINCT set_num)
FROM set_prices WHERE set_num IS NOT NULL AND set_num NOT IN (SELECT set_num FROM brick_sets WHERE set_num IS NOT NULL)
UNION ALL
SELECT 'orphan', 'set_retirements', 'set_num', count(*), count(DISTINCT set_num)
FROM set_retirements WHERE set_num IS NOT NULL AND set_num NOT IN (SELECT set_num FROM brick_sets WHERE set_num IS NOT NULL)
UNION ALL
SELECT 'orphan', 'inventory_parts', 'inventory_id', count(*), count(DISTINCT inventory_id)
FROM inventory_parts WHERE inventory_id IS NOT NULL AND inventory_id NOT IN (SELECT id FROM inventories WHERE id IS NOT NULL)
UNION ALL
SELECT 'orphan', 'inventory_minifigs', 'inventory_id', count(*), count(DISTINCT inventory_id)
FROM inventory_minifigs WHERE inventory_id IS NOT NULL AND inventory_id NOT IN (SELECT id FROM inventories WHERE id IS NOT NULL)
UNION ALL
SELECT 'orphan', 'inventory_parts', 'part_num', count(*), count(DISTINCT part_num)
FROM inventory_parts WHERE part_num IS NOT NULL AND part_num NOT IN (SELECT part_num FROM parts WHERE part_num IS NOT NULL)
UNION ALL
SELECT 'orphan', 'inventory_parts', 'color_id', count(*), count(DISTINCT color_id)
FROM inventory_parts WHERE color_id IS NOT NULL AND color_id NOT IN (SELECT id FROM colors WHERE id IS NOT NULL)
UNION ALL
SELECT 'orphan', 'inventory_minifigs', 'fig_num', count(*), count(DISTINCT fig_num)
FROM inventory_minifigs WHERE fig_num IS NOT NULL AND fig_num NOT IN (SELECT fig_num FROM minifigs WHERE fig_num IS NOT NULL)
