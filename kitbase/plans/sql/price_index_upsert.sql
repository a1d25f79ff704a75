WITH prices AS (
  SELECT set_num, max(observed_on) AS observed_on,
         max(original_rrp) FILTER (WHERE is_top) AS original_rrp,
         max(secondary_price) FILTER (WHERE is_top) AS secondary_price,
         count(*) AS n_observations
  FROM (SELECT *, observed_on = max(observed_on) OVER (PARTITION BY set_num) AS is_top
        FROM (SELECT DISTINCT set_num, observed_on, original_rrp, secondary_price FROM set_prices))
  GROUP BY set_num
),
premium AS (
  SELECT set_num, observed_on, original_rrp, secondary_price,
         (secondary_price - original_rrp) / original_rrp AS secondary_market_premium
  FROM prices WHERE original_rrp > 0 AND secondary_price IS NOT NULL
)
SELECT * FROM prices
