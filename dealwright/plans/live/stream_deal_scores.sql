-- The best score of each update of an open deal.
-- Uses: scored_deals
-- Swaps: rated_deals=rated_updates
SELECT DISTINCT ON (update_id)
       update_id, opportunity_id, updated_at, sales_agent, open_deal_age_days, deal_score, deal_tier
FROM scored_deals
ORDER BY update_id, deal_score DESC
