-- Each timely upsert counts in the seven windows that start on its UTC day and the six before.
-- Uses: clean_updates
SELECT to_timestamp((floor(epoch(updated_at) / 86400) - days_back) * 86400) AS window_start,
       product,
       count(*) AS updates,
       count(*) FILTER (is_won) AS won_updates,
       count(*) FILTER (is_closed AND NOT is_won) AS lost_updates,
       ifnull(sum(close_value) FILTER (is_won), 0)::DOUBLE AS won_value
FROM clean_updates CROSS JOIN range(7) AS week (days_back)
WHERE NOT is_delete AND epoch_us(received_at) - epoch_us(updated_at) <= 72 * 3600e6
GROUP BY ALL
