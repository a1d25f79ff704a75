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
cyc AS (SELECT DISTINCT w.id FROM walk w WHERE w.last_parent = w.id)
SELECT f.id, t.parent_id,
  CASE WHEN t.parent_id = f.id THEN 'self_parent'
       WHEN f.id IN (SELECT id FROM cyc) THEN 'cycle'
       WHEN t.parent_id NOT IN (SELECT id FROM themes WHERE id IS NOT NULL) THEN 'dangling_parent'
       ELSE 'below_fault' END AS fault
FROM fin f JOIN (SELECT DISTINCT id, parent_id FROM themes) t ON t.id = f.id
WHERE f.id NOT IN (SELECT id FROM lineage)
