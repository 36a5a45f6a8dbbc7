-- The win rate of closed deals per age bucket.
-- Uses: stage_transitions
SELECT deal_age_bucket, count(*) AS closed_deals, count(*) FILTER (is_won) AS won_deals,
       round(1000 * won_deals / closed_deals) / 10 AS win_rate_pct
FROM stage_transitions
WHERE is_closed
GROUP BY deal_age_bucket
