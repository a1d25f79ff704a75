WITH feed_rows AS (SELECT DISTINCT * FROM inventory_feed),
validated AS (
  SELECT batch_id, line_no, received_at,
    trim(inventory_id, ' ') AS inv, trim(part_num, ' ') AS part, trim(color_id, ' ') AS col,
    trim(quantity, ' ') AS qty, is_spare AS spare
  FROM feed_rows
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(inv, '[0-9]+') THEN TRY_CAST(inv AS BIGINT) END AS inv_v,
    CASE WHEN regexp_full_match(col, '-?[0-9]+') THEN TRY_CAST(col AS BIGINT) END AS col_v,
    CASE WHEN regexp_full_match(qty, '[0-9]+') THEN TRY_CAST(qty AS INTEGER) END AS qty_v
  FROM validated
),
checked AS (
  SELECT *,
    CASE WHEN inv_v IS NULL THEN 'inventory_id'
         WHEN part IS NULL OR part = '' THEN 'part_num'
         WHEN NOT (col IS NULL OR col = '' OR col_v IS NOT NULL) THEN 'color_id'
         WHEN qty_v IS NULL OR qty_v < 1 THEN 'quantity'
         WHEN NOT (spare IS NULL OR spare IN ('t', 'f', '')) THEN 'is_spare' END AS reject_reason
  FROM typed
),
result AS (
  SELECT batch_id, line_no, received_at,
    CASE WHEN reject_reason IS NULL THEN inv_v END AS inventory_id,
    CASE WHEN reject_reason IS NULL THEN part END AS part_num,
    CASE WHEN reject_reason IS NULL THEN col_v END AS color_id,
    CASE WHEN reject_reason IS NULL THEN qty_v END AS quantity,
    CASE WHEN reject_reason IS NULL THEN (CASE spare WHEN 't' THEN true WHEN 'f' THEN false END) END AS is_spare,
    reject_reason
  FROM checked
),
valid AS (SELECT * FROM result WHERE reject_reason IS NULL),
newest AS (SELECT inventory_id, max(batch_id) AS b FROM valid GROUP BY inventory_id),
old_elements AS (
  SELECT inventory_id, part_num, color_id, is_spare, sum(quantity) AS q, true AS present
  FROM inventory_parts WHERE inventory_id IN (SELECT inventory_id FROM newest) GROUP BY ALL
),
new_elements AS (
  SELECT v.inventory_id, part_num, color_id, is_spare, sum(quantity) AS q, true AS present
  FROM valid v JOIN newest n ON n.inventory_id = v.inventory_id AND v.batch_id = n.b GROUP BY ALL
),
matched AS (
  SELECT coalesce(o.inventory_id, n.inventory_id) AS inventory_id, o.present AS o, n.present AS n, o.q AS oq, n.q AS nq
  FROM old_elements o FULL JOIN new_elements n ON o.inventory_id = n.inventory_id
    AND o.part_num IS NOT DISTINCT FROM n.part_num AND o.color_id IS NOT DISTINCT FROM n.color_id
    AND o.is_spare IS NOT DISTINCT FROM n.is_spare
)
SELECT m.inventory_id, any_value(b) AS batch_id, count(*) FILTER (o IS NULL) AS lines_added,
       count(*) FILTER (n IS NULL) AS lines_removed,
       count(*) FILTER (o AND n AND oq IS DISTINCT FROM nq) AS lines_changed,
       count(*) FILTER (o AND n AND oq IS NOT DISTINCT FROM nq) AS lines_unchanged
FROM matched m JOIN newest USING (inventory_id) GROUP BY m.inventory_id
