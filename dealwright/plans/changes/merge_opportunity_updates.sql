-- Exported deals that no update names, and the last update of every other deal.
SELECT *, NULL::BIGINT AS last_update_id
FROM opportunities ANTI JOIN opportunity_updates USING (opportunity_id)
WHERE opportunity_id IS NOT NULL
UNION ALL
SELECT * EXCLUDE (update_id, updated_at, received_at, change_type), update_id
FROM opportunity_updates
WHERE opportunity_id IS NOT NULL
QUALIFY change_type != 'delete'
    AND row_number() OVER (PARTITION BY opportunity_id ORDER BY updated_at DESC, update_id DESC) = 1
