-- The funnel for every subset of its four keys.
-- Uses: enrich_deals
SELECT grouping(engage_cohort_month, account_size_tier, product_series, regional_office)::INT
           AS rolled_up,
       engage_cohort_month, account_size_tier, product_series, regional_office,
       count(*) AS total_deals_entered,
       count(*) FILTER (stage_order >= 2) AS deals_engaging,
       count(*) FILTER (is_won) AS deals_won,
       count(*) FILTER (is_closed AND NOT is_won) AS deals_lost,
       round(1000 * deals_won / total_deals_entered) / 10 AS overall_win_rate_pct,
       round(10 * sum(days_to_close) FILTER (is_won)
             / count(days_to_close) FILTER (is_won))::BIGINT / 10 AS avg_days_to_close_won,
       ifnull(sum(close_value) FILTER (is_won), 0)::DOUBLE AS total_revenue_won,
       count(DISTINCT account) AS distinct_accounts
FROM enrich_deals
WHERE engage_date IS NOT NULL
GROUP BY CUBE (engage_cohort_month, account_size_tier, product_series, regional_office)
HAVING count(*) > 0
