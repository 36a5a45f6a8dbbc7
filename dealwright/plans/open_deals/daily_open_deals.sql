-- Every day of an office is held against the engage and close dates of all its deals.
-- Uses: enrich_deals
WITH life AS (
    SELECT regional_office, engage_date, if(is_closed, close_date, NULL) AS closed_on,
           count(*) AS deals
    FROM enrich_deals
    WHERE engage_date <= DATE '2025-06-30' AND (NOT is_closed OR close_date >= engage_date)
    GROUP BY ALL
), calendar AS (
    SELECT regional_office,
           unnest(generate_series(min(engage_date), DATE '2025-06-30', INTERVAL 1 DAY))::DATE AS day
    FROM life
    GROUP BY regional_office
)
SELECT life.regional_office, day AS calendar_day,
       sum(if(engage_date = day, deals, 0))::BIGINT AS opened,
       sum(if(closed_on = day, deals, 0))::BIGINT AS closed,
       sum(if(closed_on <= day, 0, deals))::BIGINT AS open_deals,
       sum(if(closed_on <= day OR day - engage_date <= 30, 0, deals))::BIGINT AS stalled_deals
FROM calendar
JOIN life ON life.regional_office IS NOT DISTINCT FROM calendar.regional_office
         AND engage_date <= day
GROUP BY ALL
