-- The reps that have exactly one distinct clean row.
-- Uses: clean_sales_teams
SELECT * FROM (SELECT DISTINCT * FROM clean_sales_teams)
QUALIFY count(*) OVER (PARTITION BY sales_agent) = 1
