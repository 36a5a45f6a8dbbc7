-- Each account with the first by name of its listed owners other than itself.
-- Uses: clean_accounts
SELECT account,
       min(subsidiary_of) FILTER (
           subsidiary_of != account AND subsidiary_of IN (SELECT account FROM clean_accounts)
       ) AS parent
FROM clean_accounts
GROUP BY account
