-- Open deals times the last year's win rate and mean won value, over its mean days to win.
-- Uses: enrich_deals
SELECT regional_office, product_series,
       count(*) FILTER (NOT is_closed) AS open_deals,
       count(*) FILTER (is_closed) AS closed_deals,
       100 * avg(is_won::INT) FILTER (is_closed) AS win_rate_pct,
       avg(close_value) FILTER (is_won) AS avg_deal_size,
       avg(days_to_close) FILTER (is_won) AS avg_days_to_close,
       open_deals * win_rate_pct / 100 * avg_deal_size / nullif(avg_days_to_close, 0)
           AS revenue_per_day
FROM enrich_deals
WHERE NOT is_closed
   OR (close_date BETWEEN DATE '2024-07-01' AND DATE '2025-06-30' AND close_date >= engage_date)
GROUP BY regional_office, product_series
