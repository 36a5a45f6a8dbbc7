-- Totals and ranks per rep over the merged deals.
-- Uses: clean_opportunities
-- Swaps: opportunities=merge_opportunity_updates
SELECT sales_agent,
       count(*) FILTER (NOT is_closed) AS deals_open,
       count(*) FILTER (is_won) AS deals_won,
       count(*) FILTER (is_closed AND NOT is_won) AS deals_lost,
       ifnull(sum(close_value) FILTER (is_won), 0)::DOUBLE AS total_revenue,
       rank() OVER (ORDER BY total_revenue DESC) AS global_rank_raw
FROM clean_opportunities
WHERE sales_agent IS NOT NULL
GROUP BY sales_agent
