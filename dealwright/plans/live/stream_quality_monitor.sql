-- Faults of all delivered rows per UTC day of arrival.
-- Uses: clean_accounts
SELECT make_timestamp(epoch_us(received_at))::DATE AS received_day,
       count(*) AS delivered_rows,
       count(*) - count(opportunity_id) AS null_ids,
       count(*) FILTER (epoch_us(received_at) - epoch_us(updated_at) > 72 * 3600e6) AS late_rows,
       count(*) FILTER (is_deal AND stage NOT IN ('Prospecting', 'Engaging', 'Won', 'Lost'))
           AS bad_stages,
       count(*) FILTER (is_deal AND deal_stage = 'Won' AND round(ifnull(close_value, 0) * 100) <= 0)
           AS bad_won_values,
       count(name) FILTER (is_deal AND name NOT IN (SELECT account FROM clean_accounts))
           AS unknown_accounts,
       greatest(null_ids, bad_stages, bad_won_values) = 0 AS passed
FROM (
    SELECT *, change_type != 'delete' AND opportunity_id IS NOT NULL AS is_deal,
           regexp_replace(deal_stage, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS stage,
           regexp_replace(account, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS name
    FROM opportunity_updates
)
GROUP BY received_day
