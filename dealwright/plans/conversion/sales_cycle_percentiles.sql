-- Exact percentiles of the days that won deals took.
-- Uses: enrich_deals
SELECT account_size_tier, product_series, count(*) AS won_deals,
       sum(days_to_close) / count(*) AS avg_days,
       quantile_cont(days_to_close, 0.25) AS p25_days,
       quantile_cont(days_to_close, 0.5) AS median_days,
       quantile_cont(days_to_close, 0.75) AS p75_days,
       quantile_cont(days_to_close, 0.9) AS p90_days,
       rank() OVER (PARTITION BY account_size_tier ORDER BY median_days) AS speed_rank
FROM enrich_deals
WHERE is_won AND days_to_close >= 0
GROUP BY account_size_tier, product_series
