SELECT year, count(*) AS n_sets FROM brick_sets GROUP BY year
