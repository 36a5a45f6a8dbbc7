-- Every open deal rescored under every weighting in steps of five percent.
-- Uses: deal_scoring
WITH step AS (
    SELECT unnest(range(5, 100, 5))::INT AS weight
), rescored AS (
    SELECT s.weight AS stage_weight, r.weight AS recency_weight, a.weight AS account_weight,
           h.weight AS history_weight, deal_tier,
           round((s.weight * stage_score + r.weight * recency_score
                  + a.weight * account_quality_score + h.weight * historical_win_rate_score) / 10)
               / 10 AS score
    FROM step AS s CROSS JOIN step AS r CROSS JOIN step AS a
    JOIN step AS h ON h.weight = 100 - s.weight - r.weight - a.weight
    LEFT JOIN deal_scoring ON true
)
SELECT stage_weight, recency_weight, account_weight, history_weight,
       count(*) FILTER (score >= 70) AS hot_deals,
       count(*) FILTER (score >= 45 AND score < 70) AS warm_deals,
       count(*) FILTER (score < 45) AS cold_deals,
       count(*) FILTER (deal_tier != if(score >= 70, 'Hot', if(score >= 45, 'Warm', 'Cold')))
           AS changed_deals
FROM rescored
GROUP BY ALL
