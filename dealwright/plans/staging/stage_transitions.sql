-- The stages that each deal has passed, and its age bucket if it is closed.
-- Uses: enrich_deals
SELECT opportunity_id, sales_agent, account, product, regional_office, account_size_tier,
       product_series, engage_date, close_date, close_value, is_won, is_closed, days_to_close,
       engage_cohort_month, stage_order AS final_stage_order, deal_stage AS final_stage,
       1 AS reached_prospecting,
       (stage_order >= 2)::INT AS reached_engaging,
       is_closed::INT AS reached_terminal,
       is_won::INT AS reached_won,
       CASE WHEN NOT is_closed THEN NULL
            WHEN days_to_close <= 30 THEN '0-30 days'
            WHEN days_to_close <= 60 THEN '31-60 days'
            WHEN days_to_close <= 90 THEN '61-90 days'
            WHEN days_to_close <= 180 THEN '91-180 days'
            ELSE '180+ days' END AS deal_age_bucket
FROM enrich_deals
