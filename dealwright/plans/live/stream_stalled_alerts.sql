-- The first instant at which each update is in force with its deal more than 30 days old.
-- Uses: clean_updates
WITH span AS (
    SELECT *, lead(updated_at) OVER (PARTITION BY opportunity_id
                                     ORDER BY updated_at, update_id) AS superseded_at,
           greatest(updated_at, to_timestamp(epoch(engage_date + 31))) AS stalled_at
    FROM clean_updates
)
SELECT opportunity_id, stalled_at, sales_agent, engage_date,
       bool_or(superseded_at IS NULL) OVER deal AS still_stalled
FROM span
WHERE NOT is_closed AND NOT is_delete AND engage_date IS NOT NULL
  AND ifnull(stalled_at < superseded_at,
             stalled_at <= (SELECT max(updated_at) FROM opportunity_updates))
WINDOW deal AS (PARTITION BY opportunity_id)
QUALIFY stalled_at = min(stalled_at) OVER deal
