SELECT set_num, year, CAST(2025 - year AS INTEGER) AS age,
  CASE WHEN year IS NULL THEN NULL WHEN 2025 - year < 0 THEN 'unreleased' WHEN 2025 - year <= 2 THEN '0-2'
       WHEN 2025 - year <= 5 THEN '3-5' WHEN 2025 - year <= 10 THEN '6-10' WHEN 2025 - year <= 20 THEN '11-20'
       ELSE '21+' END AS age_bin
FROM brick_sets
