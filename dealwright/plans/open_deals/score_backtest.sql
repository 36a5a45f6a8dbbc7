-- What became of the deals in each tier at each past cutoff.
-- Uses: scored_deals
-- Swaps: rated_deals=deals_live_at_cutoffs
SELECT cutoff, deal_tier, count(*) AS live_deals,
       sum(round(deal_score * 10)) / (10 * live_deals) AS avg_score,
       count(*) FILTER (won_soon) AS won_in_90_days,
       100 * won_in_90_days / live_deals AS won_pct
FROM scored_deals
GROUP BY cutoff, deal_tier
