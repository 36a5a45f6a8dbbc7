-- Each distinct raw deal with its number of copies and the first fault that it has.
SELECT *,
       CASE WHEN opportunity_id IS NULL THEN 'no_id'
            WHEN count(*) OVER (PARTITION BY opportunity_id) > 1 THEN 'conflicting_id'
            WHEN (deal_stage IN ('Prospecting', 'Engaging', 'Won', 'Lost')) IS NOT TRUE
                THEN 'bad_stage'
            WHEN isnan(close_value) OR abs(close_value) > 9999999999.99 THEN 'bad_value'
            WHEN deal_stage = 'Won' AND (close_value IS NULL OR close_value < 0.01) THEN 'bad_value'
            WHEN deal_stage IN ('Won', 'Lost')
                 AND (engage_date IS NULL OR close_date IS NULL OR close_date < engage_date)
                THEN 'bad_dates'
            ELSE 'accepted'
       END AS verdict
FROM (SELECT *, count(*) AS copies FROM opportunities GROUP BY ALL)
