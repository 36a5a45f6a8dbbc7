-- How often each move happens and after how long.
-- Uses: stage_moves
SELECT from_stage, to_stage, count(*) AS moves, count(DISTINCT opportunity_id) AS deals,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY from_stage) AS share_pct,
       sum(micros) / count(*) / 86400e6 AS avg_days,
       median(micros) / 86400e6 AS median_days
FROM stage_moves
GROUP BY from_stage, to_stage
