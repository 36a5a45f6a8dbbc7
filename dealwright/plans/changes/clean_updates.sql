-- Each update that names a deal, once, cleaned like an exported deal.
SELECT update_id, updated_at, received_at, change_type = 'delete' AS is_delete, opportunity_id,
       regexp_replace(COLUMNS(['sales_agent', 'product', 'account', 'deal_stage']),
                      '^\p{Zs}+|\p{Zs}+$', '', 'g'),
       engage_date,
       close_date,
       (round(ifnull(u.close_value, 0) * 100)::BIGINT * 0.01)::DECIMAL(12, 2) AS close_value,
       (u.deal_stage IN ('Won', 'Lost')) IS TRUE AS is_closed,
       (u.deal_stage = 'Won') IS TRUE AS is_won,
       if(is_closed, date_diff('day', engage_date, close_date), NULL)::INT AS days_to_close,
       if(is_closed, 3, ifnull(list_position(['Prospecting', 'Engaging'], u.deal_stage), 0))::INT
           AS stage_order
FROM (SELECT DISTINCT * FROM opportunity_updates) AS u
WHERE opportunity_id IS NOT NULL
