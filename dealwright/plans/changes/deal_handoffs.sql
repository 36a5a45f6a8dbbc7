-- Every change of owner counts for the rep who takes the deal and for the one who gives it.
-- A deal starts with its exported owner, if its exported rows name exactly one.
-- Uses: clean_updates, clean_opportunities
WITH exported AS (
    SELECT opportunity_id, min(sales_agent) AS first_owner
    FROM clean_opportunities
    GROUP BY opportunity_id
    HAVING count(DISTINCT sales_agent) = 1
), handoff AS (
    SELECT sales_agent AS taker, is_won::INT * close_value AS won_value,
           coalesce(
               lag(sales_agent) OVER (PARTITION BY opportunity_id ORDER BY updated_at, update_id),
               first_owner) AS giver
    FROM clean_updates LEFT JOIN exported USING (opportunity_id)
    WHERE NOT is_delete AND sales_agent IS NOT NULL
    QUALIFY giver != taker
)
SELECT sales_agent,
       count(*) FILTER (sales_agent = taker) AS taken_over,
       count(*) FILTER (sales_agent = giver) AS given_away,
       sum(if(sales_agent = taker, won_value, 0))::DOUBLE AS won_value_taken,
       sum(if(sales_agent = giver, won_value, 0))::DOUBLE AS won_value_given
FROM (SELECT *, unnest([taker, giver]) AS sales_agent FROM handoff)
GROUP BY sales_agent
