-- Monthly win rates, and their mean over the month and the two calendar months before it.
-- Uses: enrich_deals
SELECT account_size_tier, product_series, engage_cohort_month, tenths / 10 AS win_rate_pct,
       round(sum(tenths) OVER recent / count(tenths) OVER recent) / 10 AS rolling_win_rate_pct
FROM (
    SELECT account_size_tier, product_series, engage_cohort_month,
           round(1000 * count(*) FILTER (is_won) / nullif(count(*) FILTER (is_closed), 0)) AS tenths
    FROM enrich_deals
    WHERE engage_date IS NOT NULL
    GROUP BY ALL
)
WINDOW recent AS (
    PARTITION BY account_size_tier, product_series
    ORDER BY (engage_cohort_month || '-01')::DATE RANGE INTERVAL 2 MONTHS PRECEDING
)
