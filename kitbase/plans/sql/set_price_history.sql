WITH history AS (
  SELECT set_num, month, observed_on, max(original_rrp) AS original_rrp, max(secondary_price) AS secondary_price
  FROM (SELECT *, CAST(date_trunc('month', observed_on) AS DATE) AS month FROM set_prices WHERE observed_on IS NOT NULL
        QUALIFY observed_on = max(observed_on) OVER (PARTITION BY set_num, date_trunc('month', observed_on)))
  GROUP BY set_num, month, observed_on
),
premiums AS (
  SELECT *, CASE WHEN original_rrp > 0 THEN (secondary_price - original_rrp) / original_rrp END AS secondary_market_premium
  FROM history
)
SELECT * FROM premiums
