SELECT 'themes' AS table_name, (SELECT count(*) FROM themes) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM themes)) AS n_distinct_rows, (SELECT count(*) FROM themes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM themes)) AS n_repeated
UNION ALL
SELECT 'colors' AS table_name, (SELECT count(*) FROM colors) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM colors)) AS n_distinct_rows, (SELECT count(*) FROM colors) - (SELECT count(*) FROM (SELECT DISTINCT * FROM colors)) AS n_repeated
UNION ALL
SELECT 'parts' AS table_name, (SELECT count(*) FROM parts) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM parts)) AS n_distinct_rows, (SELECT count(*) FROM parts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM parts)) AS n_repeated
UNION ALL
SELECT 'brick_sets' AS table_name, (SELECT count(*) FROM brick_sets) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM brick_sets)) AS n_distinct_rows, (SELECT count(*) FROM brick_sets) - (SELECT count(*) FROM (SELECT DISTINCT * FROM brick_sets)) AS n_repeated
UNION ALL
SELECT 'inventories' AS table_name, (SELECT count(*) FROM inventories) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM inventories)) AS n_distinct_rows, (SELECT count(*) FROM inventories) - (SELECT count(*) FROM (SELECT DISTINCT * FROM inventories)) AS n_repeated
UNION ALL
SELECT 'inventory_parts' AS table_name, (SELECT count(*) FROM inventory_parts) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM inventory_parts)) AS n_distinct_rows, (SELECT count(*) FROM inventory_parts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM inventory_parts)) AS n_repeated
UNION ALL
SELECT 'minifigs' AS table_name, (SELECT count(*) FROM minifigs) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM minifigs)) AS n_distinct_rows, (SELECT count(*) FROM minifigs) - (SELECT count(*) FROM (SELECT DISTINCT * FROM minifigs)) AS n_repeated
UNION ALL
SELECT 'inventory_minifigs' AS table_name, (SELECT count(*) FROM inventory_minifigs) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM inventory_minifigs)) AS n_distinct_rows, (SELECT count(*) FROM inventory_minifigs) - (SELECT count(*) FROM (SELECT DISTINCT * FROM inventory_minifigs)) AS n_repeated
UNION ALL
SELECT 'set_prices' AS table_name, (SELECT count(*) FROM set_prices) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM set_prices)) AS n_distinct_rows, (SELECT count(*) FROM set_prices) - (SELECT count(*) FROM (SELECT DISTINCT * FROM set_prices)) AS n_repeated
UNION ALL
SELECT 'set_retirements' AS table_name, (SELECT count(*) FROM set_retirements) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM set_retirements)) AS n_distinct_rows, (SELECT count(*) FROM set_retirements) - (SELECT count(*) FROM (SELECT DISTINCT * FROM set_retirements)) AS n_repeated
UNION ALL
SELECT 'inventory_feed' AS table_name, (SELECT count(*) FROM inventory_feed) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM inventory_feed)) AS n_distinct_rows, (SELECT count(*) FROM inventory_feed) - (SELECT count(*) FROM (SELECT DISTINCT * FROM inventory_feed)) AS n_repeated
UNION ALL
SELECT 'recording_events' AS table_name, (SELECT count(*) FROM recording_events) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM recording_events)) AS n_distinct_rows, (SELECT count(*) FROM recording_events) - (SELECT count(*) FROM (SELECT DISTINCT * FROM recording_events)) AS n_repeated
