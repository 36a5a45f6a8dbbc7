-- The win rate of closed deals under each of the seven standard segmentations.
-- Uses: enrich_deals
SELECT segment_name, segment_value, count(*) AS total_closed, count(*) FILTER (is_won) AS won,
       round(1000 * won / total_closed) / 10 AS win_rate_pct
FROM (SELECT *, left(engage_cohort_month, 4) AS engage_year FROM enrich_deals WHERE is_closed)
UNPIVOT INCLUDE NULLS (segment_value FOR segment_name IN (
    regional_office, sales_agent, account, sector, account_size_tier, product_series, engage_year))
GROUP BY segment_name, segment_value
