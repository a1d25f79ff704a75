WITH rdates AS (SELECT set_num, min(retired_on) AS retired_on FROM set_retirements WHERE retired_on IS NOT NULL GROUP BY set_num)
SELECT b.set_num, r.retired_on,
  CASE WHEN r.retired_on > DATE '2025-06-30' AND r.retired_on <= DATE '2026-12-31' THEN 1 ELSE 0 END AS label
FROM brick_sets b LEFT JOIN rdates r ON r.set_num = b.set_num
WHERE b.year IS NOT NULL AND b.year <= 2025 AND (r.retired_on IS NULL OR r.retired_on > DATE '2025-06-30')
