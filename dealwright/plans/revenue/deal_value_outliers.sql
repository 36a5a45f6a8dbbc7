-- Won deals more than ten median deviations from their product's median, worked out in cents.
-- Uses: clean_opportunities
WITH win AS (
    SELECT *, (close_value * 100)::BIGINT AS cents,
           median(cents) OVER (PARTITION BY product) AS centre
    FROM clean_opportunities
    WHERE is_won AND product IS NOT NULL AND close_value > 0
)
SELECT opportunity_id, sales_agent, product, close_value, centre / 100 AS median_value,
       spread / 100 AS median_deviation, ((cents - centre) / 100) / (spread / 100) AS deviations
FROM (SELECT *, median(abs(cents - centre)) OVER (PARTITION BY product) AS spread FROM win)
WHERE spread > 0 AND abs(cents - centre) > 10 * spread
