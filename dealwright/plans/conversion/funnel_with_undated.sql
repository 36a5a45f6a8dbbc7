-- The funnel over all deals. Ratios are scaled to whole numbers first, so that halves are exact.
-- Uses: enrich_deals
WITH cell AS (
    SELECT engage_cohort_month, account_size_tier, product_series, regional_office,
           count(*) AS entered,
           count(*) FILTER (stage_order >= 2) AS engaged,
           count(*) FILTER (is_won) AS won,
           count(*) FILTER (is_closed AND NOT is_won) AS lost,
           sum(days_to_close) FILTER (is_won) AS days,
           count(days_to_close) FILTER (is_won) AS timed,
           sum((close_value * 100)::BIGINT) FILTER (is_won) AS cents
    FROM enrich_deals
    GROUP BY ALL
)
SELECT engage_cohort_month, account_size_tier, product_series, regional_office,
       entered AS total_deals_entered, entered AS deals_prospecting, engaged AS deals_engaging,
       won AS deals_won, lost AS deals_lost,
       round(1000 * engaged / entered) / 10 AS prospecting_to_engaging_pct,
       round(1000 * won / nullif(engaged, 0)) / 10 AS engaging_to_won_pct,
       round(1000 * won / entered) / 10 AS overall_win_rate_pct,
       round(10 * days / timed)::BIGINT / 10 AS avg_days_to_close_won,
       ifnull(cents, 0) / 100 AS total_revenue_won,
       round(cents / won)::BIGINT / 100 AS avg_deal_size_won,
       entered - engaged AS leak_prospecting_to_engaging,
       engaged - won AS leak_engaging_to_won,
       if(entered - engaged > engaged - won, 'Prospecting → Engaging', 'Engaging → Won')
           AS biggest_leak_stage
FROM cell
