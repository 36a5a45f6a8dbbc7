-- All names that each listed name reaches through chains of single edits.
-- Uses: clean_accounts, similar_names
WITH RECURSIVE reach AS (
    SELECT account, count(*) AS records, account AS reached FROM clean_accounts GROUP BY account
    UNION
    SELECT reach.account, records, similar_account
    FROM reach JOIN similar_names ON similar_names.account = reached
)
SELECT account, records, min(reached) AS canonical_account, count(*) AS cluster_size
FROM reach
GROUP BY ALL
