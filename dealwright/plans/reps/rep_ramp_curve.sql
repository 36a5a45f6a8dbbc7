-- Results per starting year and 90-day period since each rep's first deal.
-- Uses: clean_opportunities
SELECT year(started)::INT AS start_year,
       (date_diff('day', started, engage_date) // 90)::INT AS ramp_period,
       count(DISTINCT sales_agent) AS active_reps,
       count(*) AS total_deals,
       count(*) FILTER (is_closed) AS closed_deals,
       count(*) FILTER (is_won) AS won_deals,
       100 * won_deals / nullif(closed_deals, 0) AS win_rate_pct,
       ifnull(sum(close_value) FILTER (is_won), 0)::DOUBLE / active_reps AS revenue_per_rep
FROM (
    SELECT *, min(engage_date) OVER (PARTITION BY sales_agent) AS started
    FROM clean_opportunities
    WHERE sales_agent IS NOT NULL AND engage_date IS NOT NULL
)
GROUP BY start_year, ramp_period
