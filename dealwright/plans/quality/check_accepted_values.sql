-- The stages and tiers that are not on their lists.
-- Uses: clean_opportunities, clean_accounts, deal_scoring
SELECT relation, column_name, value, count(*) AS n_records
FROM (
    SELECT 'clean_opportunities', 'deal_stage', deal_stage FROM clean_opportunities
    WHERE deal_stage NOT IN ('Prospecting', 'Engaging', 'Won', 'Lost')
    UNION ALL
    SELECT 'clean_accounts', 'account_size_tier', account_size_tier FROM clean_accounts
    WHERE account_size_tier NOT IN ('SMB', 'Mid-Market', 'Enterprise')
    UNION ALL
    SELECT 'deal_scoring', 'deal_tier', deal_tier FROM deal_scoring
    WHERE deal_tier NOT IN ('Hot', 'Warm', 'Cold')
) AS offenders (relation, column_name, value)
GROUP BY ALL
