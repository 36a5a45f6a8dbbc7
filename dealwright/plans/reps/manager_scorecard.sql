-- The rep mart rolled up to teams.
-- Uses: rep_performance
SELECT manager, regional_office, count(*) AS reps,
       sum(rep.total_deals)::BIGINT AS total_deals,
       sum(rep.deals_won)::BIGINT AS deals_won,
       sum(cents) / 100 AS total_revenue,
       100 * sum(rep.deals_won) / nullif(sum(rep.deals_won + deals_lost), 0) AS win_rate_pct,
       median(cents) / 100 AS median_rep_revenue,
       first(sales_agent ORDER BY cents DESC, sales_agent) AS top_rep,
       sum(global_rank_raw - global_rank_normalized) / count(*) AS avg_rank_gain,
       rank() OVER (PARTITION BY regional_office ORDER BY sum(cents) DESC) AS rank_in_region
FROM (SELECT *, round(total_revenue * 100)::BIGINT AS cents FROM rep_performance) AS rep
WHERE manager IS NOT NULL
GROUP BY manager, regional_office
