-- Every win is held against each quarter from its account's first win up to the export.
-- Uses: clean_opportunities
WITH win AS (
    SELECT account, close_value, close_date,
           min(close_date) OVER (PARTITION BY account) AS first_win
    FROM clean_opportunities
    WHERE is_won AND account IS NOT NULL AND close_date <= DATE '2025-06-30'
)
SELECT year(first_win) || '-Q' || quarter(first_win) AS first_win_quarter, quarters_since,
       count(DISTINCT account) AS cohort_accounts,
       count(DISTINCT account) FILTER (won_after = quarters_since) AS buying_accounts,
       ifnull(sum(close_value) FILTER (won_after = quarters_since), 0)::DOUBLE AS revenue,
       100 * buying_accounts / cohort_accounts AS retention_pct
FROM (
    SELECT *, date_diff('quarter', first_win, close_date) AS won_after,
           unnest(generate_series(date_diff('quarter', first_win, DATE '2025-06-30')))::INT
               AS quarters_since
    FROM win
)
GROUP BY first_win_quarter, quarters_since
