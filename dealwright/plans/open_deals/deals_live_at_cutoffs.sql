-- The deals that were live at each past quarter end, as scoring would have seen them then.
-- Uses: enrich_deals
WITH replay AS (
    SELECT *, unnest(['2024-03-31', '2024-06-30', '2024-09-30', '2024-12-31'])::DATE AS cutoff
    FROM enrich_deals
), rates AS (
    SELECT cutoff, product_series, account_size_tier,
           round(1000 * count(*) FILTER (is_won) / count(*)) / 10 AS rate
    FROM replay
    WHERE is_closed AND close_date <= cutoff
    GROUP BY ALL
)
SELECT cutoff, revenue_tier,
       if(is_closed, 'Engaging', deal_stage) AS deal_stage,
       cutoff - engage_date AS open_deal_age_days,
       ifnull(rate, 0) AS segment_win_rate_pct,
       is_won AND close_date - cutoff <= 90 AS won_soon
FROM replay
LEFT JOIN rates USING (cutoff, product_series, account_size_tier)
WHERE engage_date <= cutoff AND (NOT is_closed OR close_date > cutoff)
