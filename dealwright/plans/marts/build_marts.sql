-- The size and the control total of each mart.
-- Uses: funnel_analysis, rep_performance, deal_scoring, cohort_analysis
SELECT mart, count(deals) AS row_count, ifnull(sum(deals), 0)::BIGINT AS deal_count,
       ifnull(sum(round(amount * 100)::BIGINT), 0) / 100 AS control_total
FROM unnest(['funnel_analysis', 'rep_performance', 'deal_scoring', 'cohort_analysis']) AS m (mart)
LEFT JOIN (
    SELECT 'funnel_analysis', total_deals_entered, total_revenue_won FROM funnel_analysis
    UNION ALL SELECT 'rep_performance', total_deals, total_revenue FROM rep_performance
    UNION ALL SELECT 'deal_scoring', 1, deal_score FROM deal_scoring
    UNION ALL SELECT 'cohort_analysis', total_deals, total_revenue FROM cohort_analysis
) AS stored (mart, deals, amount) USING (mart)
GROUP BY mart
