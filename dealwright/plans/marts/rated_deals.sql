-- The open deals of the export with their segments' win rates.
-- Uses: enrich_deals, historical_win_rates
SELECT enrich_deals.*, ifnull(rates.segment_win_rate_pct, 0) AS segment_win_rate_pct
FROM enrich_deals
LEFT JOIN historical_win_rates AS rates USING (product_series, account_size_tier)
WHERE NOT is_closed
