-- Accounts by falling won revenue, with running shares.
-- Uses: clean_opportunities
SELECT account, won_deals, amount::DOUBLE AS revenue,
       row_number() OVER richest AS revenue_rank,
       amount::DOUBLE / (sum(amount) OVER ())::DOUBLE * 100 AS share_pct,
       (sum(amount) OVER richest)::DOUBLE / (sum(amount) OVER ())::DOUBLE * 100 AS cumulative_pct,
       (sum(amount) OVER richest - amount) * 5 < sum(amount) OVER () * 4 AS is_core
FROM (
    SELECT account, count(*) AS won_deals, sum(close_value) AS amount
    FROM clean_opportunities
    WHERE is_won AND account IS NOT NULL
    GROUP BY account
    HAVING amount > 0
)
WINDOW richest AS (ORDER BY amount DESC, account)
