-- Every deal once per dimension, with the name that it gives for it.
-- Uses: clean_opportunities
SELECT unnest(['sales_agent', 'account', 'product']) AS dimension,
       unnest([sales_agent, account, product]) AS name,
       is_closed, is_won, close_value
FROM clean_opportunities
