-- Deals that have an id. The flags read the stage before it is trimmed.
SELECT opportunity_id,
       regexp_replace(COLUMNS(['sales_agent', 'product', 'account', 'deal_stage']),
                      '^\p{Zs}+|\p{Zs}+$', '', 'g'),
       engage_date,
       close_date,
       (round(ifnull(o.close_value, 0) * 100)::BIGINT * 0.01)::DECIMAL(12, 2) AS close_value,
       (o.deal_stage IN ('Won', 'Lost')) IS TRUE AS is_closed,
       (o.deal_stage = 'Won') IS TRUE AS is_won,
       if(is_closed, date_diff('day', engage_date, close_date), NULL)::INT AS days_to_close,
       CASE WHEN o.deal_stage = 'Prospecting' THEN 1
            WHEN o.deal_stage = 'Engaging' THEN 2
            WHEN is_closed THEN 3
            ELSE 0 END AS stage_order
FROM opportunities AS o
WHERE opportunity_id IS NOT NULL
