-- The chance of being open, and of having been won, at each age at which a deal closed.
-- Uses: enrich_deals
WITH age AS (
    SELECT product_series, if(is_closed, days_to_close, open_deal_age_days) AS age_days,
           sum(count(*)) OVER (PARTITION BY product_series ORDER BY age_days DESC)::BIGINT
               AS at_risk,
           count(*) FILTER (is_won) AS won,
           count(*) FILTER (is_closed AND NOT is_won) AS lost
    FROM enrich_deals
    WHERE age_days >= 0
    GROUP BY product_series, age_days
), survival AS (
    SELECT *, product(1 - (won + lost) / at_risk) OVER so_far AS still_open,
           ifnull(product(1 - (won + lost) / at_risk)
                  OVER (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS open_before
    FROM age
    WHERE won + lost > 0
    WINDOW so_far AS (PARTITION BY product_series ORDER BY age_days)
)
SELECT * EXCLUDE (open_before),
       sum(open_before * won / at_risk) OVER (PARTITION BY product_series ORDER BY age_days)
           AS won_by_now
FROM survival
