-- The failures of each of the 25 checks.
-- Uses: model_keys, check_unique, check_accepted_values, check_won_value_positive
-- Uses: clean_opportunities, clean_accounts, enrich_deals, funnel_analysis, cohort_analysis
WITH keyed (relation, column_name) AS (
    VALUES ('clean_opportunities', 'opportunity_id'), ('clean_sales_teams', 'sales_agent'),
           ('clean_products', 'product'), ('enrich_deals', 'opportunity_id'),
           ('stage_transitions', 'opportunity_id'), ('rep_performance', 'sales_agent'),
           ('deal_scoring', 'opportunity_id')
), listed (relation, column_name) AS (
    VALUES ('clean_opportunities', 'deal_stage'), ('clean_accounts', 'account_size_tier'),
           ('deal_scoring', 'deal_tier')
), counted (relation, column_name, check_name, failures) AS (
    SELECT *, 'not_null',
           (SELECT count(*) FROM model_keys AS k
            WHERE k.relation = keyed.relation AND value IS NULL)
    FROM keyed
    UNION ALL
    SELECT *, 'unique', (SELECT count(*) FROM check_unique AS u WHERE u.relation = keyed.relation)
    FROM keyed
    UNION ALL
    SELECT *, 'accepted_values',
           (SELECT count(*) FROM check_accepted_values AS a WHERE a.relation = listed.relation)
    FROM listed
    UNION ALL
    SELECT 'clean_opportunities', unnest(['close_value', 'is_won', 'is_closed']), 'not_null',
           count(*) - unnest([count(close_value), count(is_won), count(is_closed)])
    FROM clean_opportunities
    UNION ALL
    SELECT 'clean_accounts', 'account', 'not_null', count(*) - count(account) FROM clean_accounts
    UNION ALL
    SELECT 'enrich_deals', 'is_stalled', 'not_null', count(*) - count(is_stalled) FROM enrich_deals
    UNION ALL
    SELECT 'funnel_analysis', 'engage_cohort_month', 'not_null',
           count(*) - count(engage_cohort_month)
    FROM funnel_analysis
    UNION ALL
    SELECT 'cohort_analysis', 'engage_cohort_month', 'not_null',
           count(*) - count(engage_cohort_month)
    FROM cohort_analysis
    UNION ALL
    SELECT 'clean_opportunities', 'close_value', 'won_value_positive', count(*)
    FROM check_won_value_positive
)
SELECT *, failures = 0 AS passed FROM counted
