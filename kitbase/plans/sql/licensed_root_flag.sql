SELECT id, name, parent_id, coalesce(id IN (2, 5, 9, 14, 17, 23, 31, 40, 77, 164, 594), false) AS is_licensed_root FROM themes
