-- Each rep's ten best distinct open deals.
-- Uses: deal_scoring
SELECT sales_agent,
       row_number() OVER (PARTITION BY sales_agent
                          ORDER BY max(deal.deal_score) DESC, opportunity_id)::INT AS priority,
       opportunity_id,
       max(deal.deal_score) AS deal_score,
       arg_max(deal.deal_tier, deal.deal_score) AS deal_tier,
       bool_or(deal.is_stalled) AS is_stalled
FROM deal_scoring AS deal
WHERE sales_agent IS NOT NULL
GROUP BY sales_agent, opportunity_id
QUALIFY priority <= 10
