SELECT b.set_num, b.year, b.theme_id FROM brick_sets b
WHERE b.year IS NOT NULL AND 2025 - b.year > 3
  AND NOT EXISTS (SELECT 1 FROM inventories i WHERE i.set_num = b.set_num AND i.version > 1)
