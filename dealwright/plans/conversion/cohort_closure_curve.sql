-- Every deal is looked at again in each month from its cohort's up to the export's.
-- Uses: enrich_deals
SELECT engage_cohort_month, product_series, months_since,
       count(*) AS cohort_deals,
       count(*) FILTER (closed_after <= months_since) AS closed_to_date,
       count(*) FILTER (closed_after <= months_since AND is_won) AS won_to_date,
       ifnull(sum(close_value) FILTER (closed_after <= months_since AND is_won), 0)::DOUBLE
           AS revenue_to_date,
       100 * closed_to_date / cohort_deals AS closure_rate_pct
FROM (
    SELECT *, if(is_closed, date_diff('month', engage_date, close_date), NULL) AS closed_after,
           unnest(generate_series(date_diff('month', engage_date, DATE '2025-06-30')))::INT
               AS months_since
    FROM enrich_deals
    WHERE engage_date <= DATE '2025-06-30'
)
GROUP BY engage_cohort_month, product_series, months_since
