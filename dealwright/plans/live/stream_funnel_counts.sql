-- Once all files have landed, the counts are those of the funnel mart.
-- Uses: funnel_analysis
SELECT engage_cohort_month, account_size_tier, product_series, regional_office,
       total_deals_entered, deals_engaging, deals_won, deals_lost, overall_win_rate_pct,
       total_revenue_won
FROM funnel_analysis
