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
history AS (
  SELECT set_num, month, observed_on, max(original_rrp) AS original_rrp, max(secondary_price) AS secondary_price
  FROM (SELECT *, CAST(date_trunc('month', observed_on) AS DATE) AS month FROM set_prices WHERE observed_on IS NOT NULL
        QUALIFY observed_on = max(observed_on) OVER (PARTITION BY set_num, date_trunc('month', observed_on)))
  GROUP BY set_num, month, observed_on
),
premiums AS (
  SELECT *, CASE WHEN original_rrp > 0 THEN (secondary_price - original_rrp) / original_rrp END AS secondary_market_premium
  FROM history
),
retired AS (SELECT set_num, min(retired_on) AS r FROM set_retirements WHERE retired_on IS NOT NULL GROUP BY set_num)
SELECT ip_dependent,
       CAST(floor(((year(month) - year(r)) * 12 + month(month) - month(r)) / 12) AS INTEGER) AS years_since_retirement,
       count(DISTINCT p.set_num) AS n_sets, count(*) AS n_observations, avg(secondary_market_premium) AS mean_premium
FROM premiums p JOIN flags f ON f.set_num = p.set_num JOIN retired t ON t.set_num = p.set_num
WHERE secondary_market_premium IS NOT NULL GROUP BY 1, 2
