-- Rivals, found by comparing every two deals of one account and product.
-- Uses: clean_opportunities
WITH span AS (
    SELECT *, if(is_closed, close_date, DATE '2025-06-30') AS end_date
    FROM clean_opportunities
    QUALIFY count(*) OVER (PARTITION BY opportunity_id) = 1 AND engage_date <= end_date
)
SELECT deal.opportunity_id, deal.sales_agent, account, product,
       count(*) AS rival_deals, count(*) FILTER (rival.is_won) AS rivals_won
FROM span AS deal
JOIN span AS rival USING (account, product)
WHERE deal.sales_agent != rival.sales_agent
  AND deal.engage_date <= rival.end_date AND rival.engage_date <= deal.end_date
GROUP BY ALL
