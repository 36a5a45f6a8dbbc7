-- Each distinct upsert, enriched like a deal but aged to its own UTC day.
-- Uses: enrich_deals
-- Swaps: clean_opportunities=clean_updates
SELECT * EXCLUDE (received_at, is_delete, age)
         REPLACE (age AS open_deal_age_days, (age > 30) IS TRUE AS is_stalled)
FROM (
    SELECT *, if(is_closed, NULL, make_timestamp(epoch_us(updated_at))::DATE - engage_date)::INT
                  AS age
    FROM enrich_deals
    WHERE NOT is_delete
)
