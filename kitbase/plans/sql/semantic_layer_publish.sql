SELECT object_name, object_type, true AS has_comment FROM (VALUES ('brick_sets', 'TABLE'), ('themes', 'TABLE'), ('parts', 'TABLE'), ('colors', 'TABLE'), ('inventories', 'TABLE'), ('inventory_parts', 'TABLE'), ('minifigs', 'TABLE'), ('inventory_minifigs', 'TABLE'), ('ip_dependency_flag', 'VIEW'), ('set_complexity_score', 'VIEW'), ('figure_density', 'VIEW')) v(object_name, object_type)
