-- Won revenue in every month of the firm's range, for each office and series.
-- Uses: enrich_deals
WITH booked AS (
    SELECT regional_office, product_series, date_trunc('month', close_date) AS month,
           count(*) AS deals, sum(close_value) AS amount
    FROM enrich_deals
    WHERE close_cohort_month IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT min(month) AS first_month,
           unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS shown
    FROM booked
), summed AS (
    SELECT regional_office, product_series, shown,
           sum(if(month = shown, deals, 0)) AS deals,
           sum(if(month = shown, amount, 0)) AS current,
           sum(if(month <= shown AND year(month) = year(shown), amount, 0)) AS to_date,
           sum(if(month = shown - INTERVAL 1 YEAR, amount, 0))
               FILTER (shown - INTERVAL 1 YEAR >= first_month) AS before
    FROM booked CROSS JOIN calendar
    GROUP BY ALL
)
SELECT regional_office, product_series, strftime(shown, '%Y-%m') AS close_cohort_month,
       deals::BIGINT AS won_deals, current::DOUBLE AS revenue, to_date::DOUBLE AS ytd_revenue,
       before::DOUBLE AS prior_year_revenue,
       if(before > 0, (100 * (current - before))::DOUBLE / before::DOUBLE, NULL) AS growth_pct
FROM summed
