SELECT 'brick_sets' AS table_name, count(*) AS row_count FROM brick_sets
UNION ALL
SELECT 'themes' AS table_name, count(*) AS row_count FROM themes
UNION ALL
SELECT 'parts' AS table_name, count(*) AS row_count FROM parts
UNION ALL
SELECT 'colors' AS table_name, count(*) AS row_count FROM colors
UNION ALL
SELECT 'inventories' AS table_name, count(*) AS row_count FROM inventories
UNION ALL
SELECT 'inventory_parts' AS table_name, count(*) AS row_count FROM inventory_parts
UNION ALL
SELECT 'minifigs' AS table_name, count(*) AS row_count FROM minifigs
UNION ALL
SELECT 'inventory_minifigs' AS table_name, count(*) AS row_count FROM inventory_minifigs
