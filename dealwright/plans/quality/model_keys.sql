-- The key of every row of the seven models that should have a unique one.
-- Uses: clean_opportunities, clean_sales_teams, clean_products, enrich_deals
-- Uses: stage_transitions, rep_performance, deal_scoring
SELECT 'clean_opportunities' AS relation, 'opportunity_id' AS column_name, opportunity_id AS value
FROM clean_opportunities
UNION ALL SELECT 'clean_sales_teams', 'sales_agent', sales_agent FROM clean_sales_teams
UNION ALL SELECT 'clean_products', 'product', product FROM clean_products
UNION ALL SELECT 'enrich_deals', 'opportunity_id', opportunity_id FROM enrich_deals
UNION ALL SELECT 'stage_transitions', 'opportunity_id', opportunity_id FROM stage_transitions
UNION ALL SELECT 'rep_performance', 'sales_agent', sales_agent FROM rep_performance
UNION ALL SELECT 'deal_scoring', 'opportunity_id', opportunity_id FROM deal_scoring
