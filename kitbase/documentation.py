"""Table and column documentation stored with the catalog tables.

The text is written for analysts browsing the catalog: what a row is, what a
column means, and the traps to know before aggregating.
"""

TABLE_COMMENTS = {
    "brick_sets": "One row per released set. set_num is the key; num_parts is the stated part count as published, "
                  "not recomputed from inventories.",
    "themes": "Theme hierarchy as an adjacency list: parent_id points to the parent theme and is NULL for a root. "
              "Walk it with the lineage or licensed-theme jobs; dirty data may hold cycles.",
    "parts": "Part master data, one row per part_num, with category and material.",
    "colors": "Colour master data keyed by id, with hex rgb and a transparency flag.",
    "inventories": "Versioned bills of materials: a set may have several inventories, and the highest version is "
                   "current. Tied top versions all count.",
    "inventory_parts": "Lines of each inventory: part, colour, quantity and spare flag. No key; repeated lines count "
                       "each time. Exclude spares for certified metrics.",
    "minifigs": "Collectible figures, one row per fig_num, with their own part count.",
    "inventory_minifigs": "Figures included in each inventory with their quantity.",
}

COLUMN_COMMENTS = {
    "brick_sets": {
        "set_num": "Set number, an opaque text key such as 1234-1.",
        "name": "Set name as published; may carry blanks, quotes and non-Latin letters.",
        "year": "Release year.",
        "theme_id": "Direct theme of the set; see themes.id.",
        "num_parts": "Part count stated by the publisher.",
    },
    "themes": {
        "id": "Theme id.",
        "name": "Theme name as stored.",
        "parent_id": "Parent theme id; NULL marks a root theme.",
        "is_licensed_root": "True when this theme id is configured as a licensed root; children inherit it only "
                            "through the licensed-theme walk.",
    },
    "parts": {
        "part_num": "Part number, text with optional suffixes.",
        "name": "Part name.",
        "part_cat_id": "Part category id.",
        "part_material": "Material, mostly Plastic; anything else is a premium signal.",
    },
    "colors": {
        "id": "Colour id; -1 and 9999 are placeholders for unknown and any colour.",
        "name": "Colour name.",
        "rgb": "Six hex digits of the display colour.",
        "is_trans": "True for transparent colours.",
    },
    "inventories": {
        "id": "Inventory id.",
        "version": "Inventory version within its set; the highest is current.",
        "set_num": "Set the inventory belongs to; see brick_sets.set_num.",
    },
    "inventory_parts": {
        "inventory_id": "Inventory of the line; see inventories.id.",
        "part_num": "Part used; see parts.part_num.",
        "color_id": "Colour of the part; see colors.id.",
        "quantity": "Number of pieces on this line.",
        "is_spare": "True for spare pieces packed in addition to the build; NULL when unknown.",
    },
    "minifigs": {
        "fig_num": "Figure number, such as fig-000123.",
        "name": "Figure name.",
        "num_parts": "Parts in the figure; above 10 marks a detailed figure.",
    },
    "inventory_minifigs": {
        "inventory_id": "Inventory holding the figure; see inventories.id.",
        "fig_num": "Figure included; see minifigs.fig_num.",
        "quantity": "Number of copies of the figure.",
    },
}

VIEW_COMMENTS = {
    "ip_dependency_flag": "Certified: true when the set's theme or any ancestor theme is a licensed root.",
    "set_complexity_score": "Certified: non-spare lines relative to the theme mean, times 1 + ln(1 + distinct "
                            "colours), 4 places. Lines are counted, not quantities.",
    "figure_density": "Certified: collectible figures per non-spare line of the current inventories, 6 places.",
}
