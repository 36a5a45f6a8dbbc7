-- Every close is held against all Engaging updates of its deal.
-- Uses: clean_updates
SELECT closing.update_id, opportunity_id, closing.sales_agent, closing.is_won,
       min(engaging.updated_at) AS engaged_at,
       closing.updated_at AS closed_at,
       max(epoch_us(closing.updated_at) - epoch_us(engaging.updated_at)) / 3600e6 AS hours_to_close
FROM clean_updates AS closing
JOIN clean_updates AS engaging USING (opportunity_id)
WHERE closing.is_closed AND NOT closing.is_delete
  AND engaging.stage_order = 2 AND NOT engaging.is_delete
  AND epoch_us(closing.updated_at) - epoch_us(engaging.updated_at) BETWEEN 0 AND 90 * 86400e6
GROUP BY ALL
