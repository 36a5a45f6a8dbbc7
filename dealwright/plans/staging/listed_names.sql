-- Every row of the three dimensions, as the dimension and the name that it lists.
-- Uses: clean_sales_teams, clean_accounts, clean_products
SELECT 'sales_agent' AS dimension, sales_agent AS name FROM clean_sales_teams
UNION ALL SELECT 'account', account FROM clean_accounts
UNION ALL SELECT 'product', product FROM clean_products
