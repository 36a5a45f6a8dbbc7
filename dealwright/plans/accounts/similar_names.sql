-- Every listed or used account name with each listed name whose key is at most one edit away.
-- One edit leaves the first or the last half of the shorter key intact, which narrows the pairs.
-- Keys are then compared by code point around their first difference.
-- Uses: clean_accounts, clean_opportunities
WITH keyed AS (
    SELECT account, bool_or(listed) AS listed,
           regexp_replace(lower(account), '[^\p{L}\p{Nd}]', '', 'g') AS key, length(key) AS size
    FROM (SELECT account, true AS listed FROM clean_accounts
          UNION ALL SELECT account, false FROM clean_opportunities)
    GROUP BY account
    HAVING key != ''
), halved AS (
    SELECT *, unnest(['<' || left(key, shorter // 2), '>' || right(key, shorter // 2)]) AS half
    FROM (SELECT *, unnest([size, size - 1]) AS shorter FROM keyed)
), pair AS (
    SELECT DISTINCT one.account, one.listed, other.account AS similar_account,
           one.key AS a, other.key AS b, shorter
    FROM halved AS one
    JOIN halved AS other USING (shorter, half)
    WHERE other.listed AND shorter = least(one.size, other.size)
      AND levenshtein(one.key, other.key) <= 4
)
SELECT account, listed, similar_account, (a != b)::INT AS edits
FROM (
    SELECT *, ifnull(list_position([a[i] = b[i] FOR i IN range(1, shorter + 1)], false),
                     shorter + 1) AS spot
    FROM pair
)
WHERE substr(a, spot + (length(a) >= length(b))::INT)
    = substr(b, spot + (length(b) >= length(a))::INT)
