-- The updates that start a version, each lasting until the next one or a delete.
-- Uses: clean_updates
WITH turn AS (
    SELECT * FROM clean_updates
    WINDOW deal AS (PARTITION BY opportunity_id ORDER BY updated_at, update_id)
    QUALIFY is_delete OR lag(is_delete, 1, true) OVER deal
         OR lag(sales_agent) OVER deal IS DISTINCT FROM sales_agent
         OR lag(deal_stage) OVER deal IS DISTINCT FROM deal_stage
         OR lag(close_value) OVER deal IS DISTINCT FROM close_value
)
SELECT opportunity_id, (count(*) FILTER (NOT is_delete) OVER deal)::INT AS version_no,
       sales_agent, deal_stage, close_value, updated_at AS valid_from,
       lead(updated_at) OVER deal AS valid_to, valid_to IS NULL AS is_current
FROM turn
WINDOW deal AS (PARTITION BY opportunity_id ORDER BY updated_at, update_id)
QUALIFY NOT is_delete
