-- The path from a top owner down to each account. Walking down never enters a loop.
-- Uses: account_parents
WITH RECURSIVE walk AS (
    SELECT account, [account] AS path FROM account_parents WHERE parent IS NULL
    UNION ALL
    SELECT child.account, list_append(path, child.account)
    FROM walk JOIN account_parents AS child ON child.parent = walk.account
)
SELECT account, path, path[1] AS ultimate_parent, (len(path) - 1)::INT AS depth FROM walk
