WITH feed_rows AS (SELECT * FROM inventory_feed),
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
)
SELECT * FROM result
