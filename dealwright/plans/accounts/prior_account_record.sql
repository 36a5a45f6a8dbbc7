-- Each account and engage date is held against all of the account's earlier closes.
-- Uses: clean_opportunities
WITH record AS (
    SELECT moment.account, moment.engage_date, count(*) AS closed,
           count(*) FILTER (is_won) AS won, sum(close_value) FILTER (is_won) AS revenue,
           max(close_date) FILTER (is_won) AS last_win
    FROM (SELECT DISTINCT account, engage_date FROM clean_opportunities) AS moment
    JOIN clean_opportunities AS past
      ON past.account = moment.account AND past.close_date < moment.engage_date
    WHERE past.is_closed AND past.close_date >= past.engage_date
    GROUP BY ALL
)
SELECT opportunity_id, account, engage_date, ifnull(closed, 0) AS prior_closed,
       ifnull(won, 0) AS prior_won, ifnull(revenue, 0)::DOUBLE AS prior_revenue,
       (engage_date - last_win)::INT AS days_since_last_win,
       if(won > 0, 'repeat', 'new') AS business_type
FROM clean_opportunities
LEFT JOIN record USING (account, engage_date)
WHERE account IS NOT NULL AND engage_date IS NOT NULL
