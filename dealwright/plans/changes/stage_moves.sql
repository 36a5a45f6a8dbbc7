-- Each stay of a deal in a known stage that another stay follows.
-- Uses: clean_updates
WITH stay AS (
    SELECT * FROM clean_updates
    WHERE NOT is_delete AND deal_stage IN ('Prospecting', 'Engaging', 'Won', 'Lost')
    QUALIFY deal_stage IS DISTINCT FROM
            lag(deal_stage) OVER (PARTITION BY opportunity_id ORDER BY updated_at, update_id)
)
SELECT opportunity_id, product, deal_stage AS from_stage, lead(deal_stage) OVER deal AS to_stage,
       epoch_us(lead(updated_at) OVER deal) - epoch_us(updated_at) AS micros
FROM stay
WINDOW deal AS (PARTITION BY opportunity_id ORDER BY updated_at, update_id)
QUALIFY to_stage IS NOT NULL
