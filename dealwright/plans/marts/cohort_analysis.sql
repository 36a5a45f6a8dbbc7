-- Results per cohort, with the mean win rate of each row and the two before it.
-- Uses: enrich_deals, rep_tenure
WITH cohort AS (
    SELECT engage_cohort_month, account_size_tier, product_series, sector, regional_office,
           tenure_bucket,
           count(*) AS total_deals,
           count(*) FILTER (is_closed) AS closed_deals,
           count(*) FILTER (is_won) AS won_deals,
           sum((close_value * 100)::BIGINT) FILTER (is_won) AS won_cents,
           sum((close_value * 100)::BIGINT) FILTER (NOT is_closed) AS open_cents,
           sum(days_to_close) FILTER (is_won) AS days,
           count(days_to_close) FILTER (is_won) AS timed
    FROM enrich_deals
    LEFT JOIN rep_tenure USING (sales_agent)
    WHERE engage_date IS NOT NULL
    GROUP BY ALL
), rated AS (
    SELECT *, round(1000 * won_deals / nullif(closed_deals, 0)) AS tenths FROM cohort
)
SELECT * EXCLUDE (won_cents, open_cents, days, timed, tenths),
       tenths / 10 AS win_rate_pct,
       round(won_cents / won_deals)::BIGINT / 100 AS avg_deal_size_won,
       round(10 * days / timed)::BIGINT / 10 AS avg_sales_cycle_days,
       ifnull(won_cents, 0) / 100 AS total_revenue,
       ifnull(open_cents, 0) / 100 AS open_pipeline_value,
       round(1000 * closed_deals / total_deals) / 10 AS cohort_closure_rate_pct,
       round(sum(tenths) OVER recent / count(tenths) OVER recent) / 10 AS rolling_3m_win_rate_pct
FROM rated
WINDOW recent AS (
    PARTITION BY account_size_tier, product_series
    ORDER BY engage_cohort_month, sector NULLS LAST, regional_office NULLS LAST,
             tenure_bucket NULLS LAST
    ROWS 2 PRECEDING
)
