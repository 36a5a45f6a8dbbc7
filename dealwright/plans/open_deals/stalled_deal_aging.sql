-- Each team's stalled deals by age band.
-- Uses: enrich_deals
SELECT regional_office, manager,
       if(age <= 60, '31-60 days',
          if(age <= 90, '61-90 days', if(age <= 180, '91-180 days', '180+ days'))) AS age_band,
       count(*) AS stalled_deals,
       sum(close_value)::DOUBLE AS stalled_value,
       ifnull(sum(product_list_price), 0)::DOUBLE AS list_value,
       max(age) AS oldest_age_days,
       100 * count(*) / any_value(open_deals) AS share_of_open_pct
FROM (
    SELECT *, open_deal_age_days AS age,
           count(*) OVER (PARTITION BY regional_office, manager) AS open_deals
    FROM enrich_deals
    WHERE NOT is_closed
)
WHERE is_stalled
GROUP BY ALL
