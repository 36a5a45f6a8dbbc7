-- Each deal once per required column that it lacks.
-- Uses: clean_opportunities
SELECT 'sales_agent' AS column_name, * FROM clean_opportunities WHERE sales_agent IS NULL
UNION ALL SELECT 'product', * FROM clean_opportunities WHERE product IS NULL
UNION ALL SELECT 'account', * FROM clean_opportunities WHERE account IS NULL
UNION ALL SELECT 'deal_stage', * FROM clean_opportunities WHERE deal_stage IS NULL
UNION ALL SELECT 'engage_date', * FROM clean_opportunities WHERE engage_date IS NULL
