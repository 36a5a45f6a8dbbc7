-- Accounts that bought on four days or more and have been silent for over three mean gaps.
-- Uses: clean_opportunities
WITH purchase AS (
    SELECT account, close_date, sum(close_value) AS amount,
           close_date - lag(close_date) OVER (PARTITION BY account ORDER BY close_date) AS gap
    FROM clean_opportunities
    WHERE is_won AND account IS NOT NULL AND close_date <= DATE '2025-06-30'
    GROUP BY account, close_date
)
SELECT account, count(*) AS buying_days, sum(amount)::DOUBLE AS revenue,
       max(close_date) AS last_win_date, sum(gap) / count(gap) AS mean_gap_days,
       (DATE '2025-06-30' - max(close_date))::INT AS silent_days,
       (SELECT count(*) FROM clean_opportunities AS deal
        WHERE deal.account = purchase.account AND NOT is_closed) AS open_deals
FROM purchase
GROUP BY account
HAVING buying_days >= 4 AND silent_days > 3 * mean_gap_days
