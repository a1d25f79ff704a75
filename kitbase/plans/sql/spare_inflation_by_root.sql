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
top AS (
  SELECT set_num, max(version) AS v FROM inventories
  WHERE set_num IS NOT NULL AND version IS NOT NULL GROUP BY set_num
),
latest AS (
  SELECT i.set_num, i.id AS inventory_id
  FROM inventories i JOIN top t ON i.set_num = t.set_num AND i.version = t.v
),
totals AS (
SELECT l.set_num,
       CAST(coalesce(sum(p.quantity) FILTER (WHERE p.is_spare = false), 0) AS BIGINT) AS non_spare_quantity,
       CAST(coalesce(sum(p.quantity) FILTER (WHERE p.is_spare = true), 0) AS BIGINT) AS spare_quantity,
       CASE WHEN coalesce(sum(p.quantity) FILTER (WHERE p.is_spare = false), 0) <> 0 THEN
         coalesce(sum(p.quantity) FILTER (WHERE p.is_spare = true), 0) / sum(p.quantity) FILTER (WHERE p.is_spare = false)
       END AS spare_inflation
FROM latest l JOIN inventory_parts p ON p.inventory_id = l.inventory_id GROUP BY l.set_num
)
SELECT l.root_id, count(*) AS n_sets, CAST(sum(t.spare_quantity) AS BIGINT) AS spare_quantity,
       CAST(sum(t.non_spare_quantity) AS BIGINT) AS non_spare_quantity,
       CASE WHEN sum(t.non_spare_quantity) <> 0 THEN sum(t.spare_quantity) / sum(t.non_spare_quantity) END AS spare_inflation
FROM totals t JOIN brick_sets b ON b.set_num = t.set_num JOIN lineage l ON l.id = b.theme_id GROUP BY l.root_id
