WITH top AS (
  SELECT set_num, max(version) AS v FROM inventories
  WHERE set_num IS NOT NULL AND version IS NOT NULL GROUP BY set_num
),
latest AS (
  SELECT i.set_num, i.id AS inventory_id
  FROM inventories i JOIN top t ON i.set_num = t.set_num AND i.version = t.v
),
newest AS (
  SELECT set_num, max(original_rrp) AS original_rrp, max(secondary_price) AS secondary_price
  FROM set_prices p WHERE observed_on = (SELECT max(observed_on) FROM set_prices q WHERE q.set_num = p.set_num)
  GROUP BY set_num
),
priced AS (
  SELECT n.set_num, (secondary_price - original_rrp) / original_rrp AS premium, b.theme_id
  FROM newest n JOIN brick_sets b ON b.set_num = n.set_num
  WHERE original_rrp > 0 AND secondary_price IS NOT NULL AND b.theme_id IS NOT NULL
),
lifts AS (SELECT set_num, premium, premium - avg(premium) OVER (PARTITION BY theme_id) AS lift FROM priced),
uses AS (
  SELECT DISTINCT f.fig_num, l.set_num FROM latest l JOIN inventory_minifigs f ON f.inventory_id = l.inventory_id
)
SELECT u.fig_num, any_value(m.name) AS name, count(*) AS n_sets, round(avg(premium), 6) AS mean_premium, round(avg(lift), 6) AS mean_lift
FROM uses u JOIN lifts USING (set_num) LEFT JOIN minifigs m ON m.fig_num = u.fig_num
GROUP BY u.fig_num
