-- Performance comes from the segments seen in both quarters; here mix is simply the remainder.
-- Uses: enrich_deals
WITH segment AS (
    SELECT regional_office AS office, date_trunc('quarter', close_date) AS quarter,
           [product_series, account_size_tier] AS segment,
           count(*) AS closed, count(*) FILTER (is_won) AS won,
           count(*) / sum(count(*)) OVER (PARTITION BY office, quarter) AS share
    FROM enrich_deals
    WHERE is_closed AND close_date IS NOT NULL
    GROUP BY office, quarter, segment
)
SELECT now.office AS regional_office,
       year(now.quarter) || '-Q' || quarter(now.quarter) AS close_quarter,
       (sum(now.closed) // count(DISTINCT prior.segment))::BIGINT AS closed_deals,
       100 * sum(now.won) / sum(now.closed) AS win_rate_pct,
       100 * sum(prior.won) / sum(prior.closed) AS prior_win_rate_pct,
       win_rate_pct - prior_win_rate_pct - sum(performance) AS mix_points,
       sum(performance) AS performance_points
FROM segment AS now
JOIN segment AS prior
  ON now.office IS NOT DISTINCT FROM prior.office
 AND now.quarter = prior.quarter + INTERVAL 3 MONTHS,
LATERAL (
    SELECT if(now.segment IS NOT DISTINCT FROM prior.segment,
              50 * (now.won / now.closed - prior.won / prior.closed) * (now.share + prior.share),
              0) AS performance
)
GROUP BY regional_office, close_quarter
