-- The bridge from raw deals to the marts. Here extra matches are the remainder, not a measurement.
-- Uses: clean_opportunities, enrich_deals, rep_performance, cohort_analysis, funnel_analysis
WITH raw AS (
    SELECT opportunity_id, if(deal_stage = 'Won', round(close_value * 100), 0) AS cents
    FROM opportunities
), entry (line_name, deals, cents) AS (
    SELECT 'raw', 1, cents FROM raw
    UNION ALL SELECT 'no_id', 1, cents FROM raw WHERE opportunity_id IS NULL
    UNION ALL SELECT unnest(['enriched', 'extra_matches']), 1, is_won::INT * close_value * 100
              FROM enrich_deals
    UNION ALL SELECT 'extra_matches', -1, is_won::INT * close_value * -100 FROM clean_opportunities
    UNION ALL SELECT 'undated', 1, is_won::INT * close_value * 100
              FROM enrich_deals WHERE engage_date IS NULL
    UNION ALL SELECT 'rep_performance', total_deals, total_revenue * 100 FROM rep_performance
    UNION ALL SELECT 'cohort_analysis', total_deals, total_revenue * 100 FROM cohort_analysis
    UNION ALL SELECT 'funnel_analysis', total_deals_entered, total_revenue_won * 100
              FROM funnel_analysis
)
SELECT line_name, ifnull(sum(deals), 0)::BIGINT AS deals,
       ifnull(sum(round(cents)::BIGINT), 0) / 100 AS won_revenue
FROM unnest(['raw', 'no_id', 'enriched', 'extra_matches', 'undated', 'rep_performance',
             'cohort_analysis', 'funnel_analysis']) AS line (line_name)
LEFT JOIN entry USING (line_name)
GROUP BY line_name
