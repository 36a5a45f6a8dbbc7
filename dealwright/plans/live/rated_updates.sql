-- The enriched updates of open deals, with their segments' win rates in the export.
-- Uses: stream_enrich_updates, historical_win_rates
SELECT updates.*, ifnull(rates.segment_win_rate_pct, 0) AS segment_win_rate_pct
FROM stream_enrich_updates AS updates
LEFT JOIN historical_win_rates AS rates USING (product_series, account_size_tier)
WHERE NOT is_closed
