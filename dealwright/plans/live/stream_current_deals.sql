-- The last update of each deal, unless it is a delete.
-- Uses: clean_updates
SELECT * EXCLUDE (update_id, updated_at, received_at, is_delete),
       update_id AS last_update_id, updated_at AS last_updated_at,
       min(updated_at) OVER (PARTITION BY opportunity_id) AS first_updated_at
FROM clean_updates
QUALIFY NOT is_delete
    AND row_number() OVER (PARTITION BY opportunity_id ORDER BY updated_at DESC, update_id DESC) = 1
