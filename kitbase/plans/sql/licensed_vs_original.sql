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
flags AS (SELECT b.set_num, b.theme_id, l.is_licensed AS ip_dependent FROM brick_sets b JOIN lic l ON b.theme_id = l.id)
SELECT ip_dependent, count(*) AS n_sets, count(*) / (SELECT count(*) FROM flags) AS share FROM flags GROUP BY ip_dependent
