-- The control totals of marts that were built from trusted rows, which pass every check.
-- Uses: build_marts
-- Swaps: opportunities=trusted_deals, clean_sales_teams=trusted_sales_teams
-- Swaps: clean_accounts=trusted_accounts, clean_products=trusted_products
SELECT *, 25 AS checks_passed FROM build_marts
