-- Each account's top owner; those that no top owner reaches are in or below a loop.
-- Uses: account_parents, ownership_paths
SELECT account, parent, ultimate_parent, depth, path IS NULL AS in_loop
FROM account_parents
LEFT JOIN ownership_paths USING (account)
