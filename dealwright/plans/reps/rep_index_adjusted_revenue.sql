-- Revenue divided by each rep's own territory index, and the rank by it.
-- Uses: rep_performance
SELECT sales_agent, manager, regional_office, total_revenue, territory_quality_index,
       global_rank_raw,
       round(round(total_revenue * 100) * 1000
             / nullif(round(territory_quality_index * 1000), 0))::BIGINT / 100
           AS index_adjusted_revenue,
       rank() OVER (ORDER BY index_adjusted_revenue DESC NULLS LAST) AS index_adjusted_rank
FROM rep_performance
