-- The listed names within one edit of each unlisted name on deals.
-- Uses: clean_accounts, clean_opportunities, similar_names
SELECT account, deals, count(similar_account) AS candidates,
       first(similar_account ORDER BY similar_names.edits, similar_account) AS suggested_account,
       min(similar_names.edits) AS edits
FROM (
    SELECT account, count(*) AS deals
    FROM clean_opportunities ANTI JOIN clean_accounts USING (account)
    WHERE account IS NOT NULL
    GROUP BY account
)
LEFT JOIN similar_names USING (account)
GROUP BY account, deals
