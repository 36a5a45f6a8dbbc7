-- Tenure on the export day, counted from each rep's first engagement.
-- Uses: clean_opportunities
SELECT sales_agent, first_deal_date,
       (round(days * 10 / 365)::INT * 0.1)::DECIMAL(5, 1) AS tenure_years,
       CASE WHEN days < 365 THEN '0-1 year'
            WHEN days < 730 THEN '1-2 years'
            WHEN days < 1095 THEN '2-3 years'
            ELSE '3+ years' END AS tenure_bucket
FROM (
    SELECT sales_agent, min(engage_date) AS first_deal_date,
           date_diff('day', min(engage_date), DATE '2025-06-30') AS days
    FROM clean_opportunities
    WHERE sales_agent IS NOT NULL
    GROUP BY sales_agent
)
