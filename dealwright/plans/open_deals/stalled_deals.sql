-- The open deals that were engaged more than 30 days before the export.
-- Uses: enrich_deals
SELECT regional_office, manager, sales_agent, opportunity_id, account, product, deal_stage,
       open_deal_age_days, close_value, product_list_price
FROM enrich_deals
WHERE NOT is_closed AND engage_date < DATE '2025-05-31'
