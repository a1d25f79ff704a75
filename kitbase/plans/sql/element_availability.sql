WITH latest AS (
  SELECT set_num, id FROM inventories WHERE set_num IS NOT NULL AND version IS NOT NULL
  QUALIFY version = max(version) OVER (PARTITION BY set_num)
),
elements AS (
  SELECT DISTINCT l.set_num, p.part_num, p.color_id
  FROM latest l JOIN inventory_parts p ON p.inventory_id = l.id WHERE p.is_spare = false
),
retired AS (SELECT set_num, min(retired_on) AS retired_on FROM set_retirements GROUP BY set_num HAVING min(retired_on) <= DATE '2026-12-31'),
counted AS (
  SELECT e.part_num, e.color_id, count(*) AS n_sets, count(*) FILTER (r.set_num IS NULL) AS n_live_sets,
         min(e.set_num) FILTER (r.set_num IS NULL) AS live_set, max(r.retired_on) AS last_retired
  FROM elements e LEFT JOIN retired r ON r.set_num = e.set_num GROUP BY ALL
)
SELECT part_num, color_id, n_sets, n_live_sets, CASE WHEN n_live_sets = 1 THEN live_set END AS last_live_set,
       CASE WHEN n_live_sets = 0 THEN last_retired END AS gone_on
FROM counted
