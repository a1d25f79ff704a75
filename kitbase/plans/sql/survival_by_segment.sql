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
rdates AS (SELECT set_num, min(retired_on) AS retired_on FROM set_retirements WHERE retired_on IS NOT NULL GROUP BY set_num),
base AS (SELECT set_num, ip_dependent FROM flags),
times AS (
  SELECT ip_dependent, ev, CAST((year(d) - yr) * 12 + month(d) - 1 AS INTEGER) AS month FROM (
    SELECT s.*, b.year AS yr, (r.retired_on IS NOT NULL AND r.retired_on <= DATE '2026-12-31') AS ev,
           CASE WHEN r.retired_on IS NOT NULL AND r.retired_on <= DATE '2026-12-31' THEN r.retired_on ELSE DATE '2026-12-31' END AS d
    FROM base s JOIN brick_sets b ON b.set_num = s.set_num LEFT JOIN rdates r ON r.set_num = s.set_num
    WHERE b.year IS NOT NULL AND b.year <= 2026)
  WHERE (year(d) - yr) * 12 + month(d) - 1 >= 0
),
months AS (SELECT DISTINCT ip_dependent, month FROM times WHERE ev),
risk AS (
  SELECT m.ip_dependent, m.month,
    (SELECT count(*) FROM times t WHERE t.ip_dependent IS NOT DISTINCT FROM m.ip_dependent AND t.month >= m.month) AS n_at_risk,
    (SELECT count(*) FROM times t WHERE t.ip_dependent IS NOT DISTINCT FROM m.ip_dependent AND t.month = m.month AND t.ev) AS n_retired
  FROM months m
)
SELECT ip_dependent, month, n_at_risk, n_retired,
  product(1 - n_retired / n_at_risk) OVER (PARTITION BY ip_dependent ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS survival
FROM risk
