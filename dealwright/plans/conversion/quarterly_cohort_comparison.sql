-- A two-proportion z-test between every two cohorts of quarter and size tier.
-- Uses: enrich_deals
WITH cohort AS (
    SELECT year(engage_date) || '-Q' || quarter(engage_date) AS quarter, account_size_tier AS tier,
           count(*) AS closed, count(*) FILTER (is_won) AS won
    FROM enrich_deals
    WHERE is_closed AND engage_date IS NOT NULL AND account_size_tier IS NOT NULL
    GROUP BY ALL
), pair AS (
    SELECT a.quarter AS quarter_a, a.tier AS tier_a, b.quarter AS quarter_b, b.tier AS tier_b,
           a.closed AS closed_a, b.closed AS closed_b,
           a.won / a.closed AS win_rate_a, b.won / b.closed AS win_rate_b,
           (a.won + b.won) / (a.closed + b.closed) AS p
    FROM cohort AS a
    JOIN cohort AS b ON (a.quarter, a.tier) < (b.quarter, b.tier)
)
SELECT * EXCLUDE (p),
       (win_rate_a - win_rate_b) / nullif(sqrt(p * (1 - p) * (1 / closed_a + 1 / closed_b)), 0)
           AS z_score,
       (abs(z_score) > 1.96) IS TRUE AS differs
FROM pair
