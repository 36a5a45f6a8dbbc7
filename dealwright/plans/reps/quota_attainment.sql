-- The latest quota and the wins of each rep and quarter, ranked by attainment.
-- Uses: clean_opportunities, rep_performance
WITH target AS (
    SELECT regexp_replace(q.sales_agent, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS agent, quarter,
           (round(q.quota * 100)::BIGINT * 0.01)::DECIMAL(12, 2) AS quota
    FROM rep_quotas AS q
    WHERE q.sales_agent IS NOT NULL AND regexp_full_match(quarter, '[0-9]{4}-Q[1-4]')
    QUALIFY row_number() OVER (PARTITION BY agent, quarter ORDER BY quota_id DESC) = 1
), won AS (
    SELECT sales_agent AS agent,
           printf('%04d-Q%d', year(close_date), quarter(close_date)) AS quarter,
           count(*) AS deals, sum((close_value * 100)::BIGINT) AS cents
    FROM clean_opportunities
    WHERE is_won AND sales_agent IS NOT NULL AND close_date IS NOT NULL
    GROUP BY ALL
), attained AS (
    SELECT agent AS sales_agent, quarter, quota, ifnull(deals, 0) AS won_deals,
           ifnull(cents, 0) / 100 AS revenue,
           CASE WHEN quota > 0 THEN round(1000 * ifnull(cents, 0) / (quota * 100)::BIGINT) / 10 END
               AS attainment_pct
    FROM target FULL JOIN won USING (agent, quarter)
)
SELECT attained.*,
       CASE WHEN quota > 0
            THEN rank() OVER (PARTITION BY quarter ORDER BY attainment_pct DESC NULLS LAST)
       END AS attainment_rank,
       (SELECT min(global_rank_normalized) FROM rep_performance AS rep
        WHERE rep.sales_agent = attained.sales_agent) AS global_rank_normalized
FROM attained
