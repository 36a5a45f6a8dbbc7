-- Points per component, their sum weighted 35, 30, 20 and 15 percent, and the tier.
-- Uses: rated_deals
SELECT *,
       CASE deal_stage WHEN 'Prospecting' THEN 30 WHEN 'Engaging' THEN 70 ELSE 0 END AS stage_score,
       CASE WHEN open_deal_age_days <= 14 THEN 100
            WHEN open_deal_age_days <= 30 THEN 75
            WHEN open_deal_age_days <= 60 THEN 40
            WHEN open_deal_age_days <= 90 THEN 15
            ELSE 0 END AS recency_score,
       CASE revenue_tier WHEN 'Small' THEN 30 WHEN 'Medium' THEN 60 WHEN 'Large' THEN 100 ELSE 0 END
           AS account_quality_score,
       round(segment_win_rate_pct) AS historical_win_rate_score,
       round((35 * stage_score + 30 * recency_score + 20 * account_quality_score
              + 15 * historical_win_rate_score) / 10) / 10 AS deal_score,
       if(deal_score >= 70, 'Hot', if(deal_score >= 45, 'Warm', 'Cold')) AS deal_tier
FROM rated_deals
