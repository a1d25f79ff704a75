WITH RECURSIVE walk(id, chain, last_parent) AS (
  SELECT id, [id], parent_id FROM (SELECT DISTINCT id, parent_id FROM themes WHERE id IS NOT NULL)
  UNION ALL
  SELECT w.id, list_append(w.chain, e.id), e.parent_id
  FROM walk w JOIN (SELECT DISTINCT id, parent_id FROM themes WHERE id IS NOT NULL) e ON e.id = w.last_parent
  WHERE NOT list_contains(w.chain, e.id)
),
fin AS (SELECT id, arg_max(chain, len(chain)) AS chain, arg_max_null(last_parent, len(chain)) AS last_parent
        FROM walk GROUP BY id),
lic AS (
  SELECT id, coalesce(list_has_any(chain, [2, 5, 9, 14, 17, 23, 31, 40, 77, 164, 594]::BIGINT[]), false) AS is_licensed
  FROM fin
),
lineage AS (SELECT id, chain[len(chain)] AS root_id FROM fin WHERE last_parent IS NULL),
flags AS (SELECT b.set_num, b.theme_id, l.is_licensed AS ip_dependent FROM brick_sets b JOIN lic l ON b.theme_id = l.id),
top AS (
  SELECT set_num, max(version) AS v FROM inventories
  WHERE set_num IS NOT NULL AND version IS NOT NULL GROUP BY set_num
),
latest AS (
  SELECT i.set_num, i.id AS inventory_id
  FROM inventories i JOIN top t ON i.set_num = t.set_num AND i.version = t.v
),
counts AS (
  SELECT l.set_num, count(*) AS non_spare_parts, count(DISTINCT p.color_id) AS unique_colors
  FROM latest l JOIN inventory_parts p ON p.inventory_id = l.inventory_id
  WHERE p.is_spare = false GROUP BY l.set_num
),
themed AS (
  SELECT c.*, b.theme_id FROM counts c JOIN brick_sets b ON b.set_num = c.set_num WHERE b.theme_id IS NOT NULL
),
means AS (SELECT theme_id, sum(non_spare_parts) AS s, count(*) AS n FROM themed GROUP BY theme_id),
score AS (
  SELECT t.set_num, t.theme_id, t.non_spare_parts, t.unique_colors,
         ((200 * m.s + m.n) // (2 * m.n)) / 100.0 AS avg_non_spare_parts_by_theme,
         round(t.non_spare_parts / (m.s / m.n) * (1 + ln(1 + t.unique_colors)), 4) AS set_complexity_score
  FROM themed t JOIN means m ON t.theme_id = m.theme_id
),
figs AS (
  SELECT l.set_num, CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS total_figures
  FROM latest l LEFT JOIN inventory_minifigs f ON f.inventory_id = l.inventory_id GROUP BY l.set_num
),
density AS (
SELECT c.set_num, f.total_figures, c.non_spare_parts,
       ((2 * f.total_figures * 1000000 + c.non_spare_parts) // (2 * c.non_spare_parts)) / 1000000.0 AS figure_density
FROM counts c JOIN figs f ON c.set_num = f.set_num

),
profile AS (
  SELECT b.set_num, b.name, b.year, f.ip_dependent, s.set_complexity_score, d.figure_density
  FROM brick_sets b JOIN flags f ON f.set_num = b.set_num
  JOIN score s ON s.set_num = b.set_num JOIN density d ON d.set_num = b.set_num
),
trans AS (
  SELECT l.set_num, count(*) AS non_spare_parts,
         count(*) FILTER (WHERE p.color_id IN (SELECT id FROM colors WHERE is_trans)) AS trans_lines
  FROM latest l JOIN inventory_parts p ON p.inventory_id = l.inventory_id
  WHERE p.is_spare = false GROUP BY l.set_num
),
segments AS (
  SELECT p.set_num, p.ip_dependent, p.set_complexity_score > 1.5 AS complex_set,
         p.figure_density > 0.05 AS collector,
         coalesce(t.trans_lines / t.non_spare_parts > 0.25, false) AS transparent_heavy
  FROM profile p LEFT JOIN trans t ON t.set_num = p.set_num
)
SELECT l.root_id, count(*) AS n_sets, count(*) FILTER (WHERE s.collector) AS n_collector,
       count(*) FILTER (WHERE s.complex_set) AS n_complex, count(*) FILTER (WHERE s.ip_dependent) AS n_licensed,
       count(*) FILTER (WHERE s.collector) / count(*) AS collector_share
FROM segments s JOIN brick_sets b ON b.set_num = s.set_num JOIN lineage l ON l.id = b.theme_id
GROUP BY l.root_id
