-- The funnel, computed afresh from the merged deals.
-- Uses: funnel_analysis
-- Swaps: opportunities=merge_opportunity_updates
SELECT * FROM funnel_analysis
