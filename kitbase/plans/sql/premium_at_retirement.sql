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
retired AS (SELECT set_num, min(retired_on) AS retired_on FROM set_retirements WHERE retired_on IS NOT NULL GROUP BY set_num),
days AS (
  SELECT set_num, observed_on, max(original_rrp) AS retail, max(secondary_price) AS resale FROM set_prices GROUP BY ALL
),
priced AS (
  SELECT d.set_num, r.retired_on, d.observed_on, (d.resale - d.retail) / d.retail AS premium
  FROM days d JOIN retired r ON r.set_num = d.set_num WHERE d.retail > 0 AND d.resale IS NOT NULL
),
before AS (SELECT * FROM priced WHERE observed_on <= retired_on
           QUALIFY row_number() OVER (PARTITION BY set_num ORDER BY observed_on DESC) = 1),
after AS (SELECT * FROM priced WHERE observed_on > retired_on
          QUALIFY row_number() OVER (PARTITION BY set_num ORDER BY observed_on) = 1)
SELECT p.set_num, f.ip_dependent, p.retired_on, b.observed_on AS before_on, b.premium AS premium_before,
       a.observed_on AS after_on, a.premium AS premium_after, a.premium - b.premium AS premium_change
FROM (SELECT DISTINCT set_num, retired_on FROM priced) p
LEFT JOIN before b ON b.set_num = p.set_num LEFT JOIN after a ON a.set_num = p.set_num
LEFT JOIN flags f ON f.set_num = p.set_num
