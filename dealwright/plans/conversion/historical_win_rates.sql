-- The win rate of closed deals per series and size tier.
-- Uses: enrich_deals
SELECT product_series, account_size_tier,
       count(*) AS total_closed,
       count(*) FILTER (is_won) AS total_won,
       round(1000 * total_won / total_closed) / 10 AS segment_win_rate_pct
FROM enrich_deals
WHERE is_closed
GROUP BY product_series, account_size_tier
