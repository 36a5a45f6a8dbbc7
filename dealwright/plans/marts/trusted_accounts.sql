-- The accounts that have exactly one distinct clean row.
-- Uses: clean_accounts
SELECT * FROM (SELECT DISTINCT * FROM clean_accounts)
QUALIFY count(*) OVER (PARTITION BY account) = 1
