-- The scoring mart's columns of every scored deal.
-- Uses: scored_deals
SELECT opportunity_id, sales_agent, manager, regional_office, account, product, product_series,
       deal_stage, engage_date, account_size_tier, revenue_tier, account_revenue,
       open_deal_age_days, is_stalled, segment_win_rate_pct, stage_score, recency_score,
       account_quality_score, historical_win_rate_score, deal_score, deal_tier
FROM scored_deals
