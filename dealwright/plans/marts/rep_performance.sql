-- Results and ranks per rep. Money is held in whole cents, so that halves are exact.
-- Uses: enrich_deals, rep_tenure
WITH rep AS (
    SELECT sales_agent, manager, regional_office,
           count(*) AS deals,
           count(*) FILTER (is_closed) AS closed,
           count(*) FILTER (is_won) AS won,
           ifnull(sum((close_value * 100)::BIGINT) FILTER (is_won), 0) AS cents,
           sum(days_to_close) FILTER (is_won) AS days,
           count(days_to_close) FILTER (is_won) AS timed,
           round(sum((account_revenue * 100)::BIGINT) / count(account_revenue))::HUGEINT
               AS territory
    FROM enrich_deals
    GROUP BY ALL
), compared AS (
    SELECT *,
           round(sum(cents) OVER office / count(*) OVER office) / 100 AS office_mean,
           round(1000 * territory * count(territory) OVER office
                 / nullif(sum(territory) OVER office, 0)) / 1000 AS quality,
           cents * count(territory) OVER office * nullif(sum(territory) OVER (), 0) AS above,
           nullif(sum(territory) OVER office * count(territory) OVER (), 0) AS below
    FROM rep
    WINDOW office AS (PARTITION BY regional_office)
), adjusted AS (
    SELECT *,
           sign(above) * sign(below) * ((2 * abs(above) + abs(below)) // (2 * abs(below)))
               AS adjusted_cents
    FROM compared
)
SELECT sales_agent, manager, regional_office, tenure_years, tenure_bucket,
       deals AS total_deals, won AS deals_won, closed - won AS deals_lost,
       deals - closed AS deals_open,
       round(1000 * won / nullif(closed, 0)) / 10 AS win_rate_pct,
       cents / 100 AS total_revenue,
       round(cents / nullif(won, 0))::BIGINT / 100 AS avg_deal_size,
       round(10 * days / timed)::BIGINT / 10 AS avg_days_to_close,
       territory / 100 AS avg_territory_account_revenue,
       office_mean AS region_avg_revenue,
       quality AS territory_quality_index,
       rank() OVER (PARTITION BY regional_office ORDER BY cents DESC) AS rank_in_region,
       rank() OVER (ORDER BY cents DESC) AS global_rank_raw,
       adjusted_cents / 100 AS territory_adjusted_revenue,
       rank() OVER (ORDER BY adjusted_cents DESC NULLS LAST) AS global_rank_normalized
FROM adjusted
LEFT JOIN rep_tenure USING (sales_agent)
