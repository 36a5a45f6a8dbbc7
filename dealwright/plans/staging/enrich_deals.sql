-- Every deal with each combination of its dimension matches, aged to the export day.
-- Uses: clean_opportunities, clean_sales_teams, clean_accounts, clean_products
SELECT deal.*,
       team.* EXCLUDE (sales_agent),
       sector, year_established, revenue AS account_revenue, employees,
       account_size_tier, revenue_tier, office_location,
       series AS product_series, sales_price AS product_list_price,
       if(is_closed, NULL, date_diff('day', engage_date, DATE '2025-06-30'))::INT
           AS open_deal_age_days,
       (open_deal_age_days > 30) IS TRUE AS is_stalled,
       left(engage_date::VARCHAR, 7) AS engage_cohort_month,
       if(is_won, left(close_date::VARCHAR, 7), NULL) AS close_cohort_month
FROM clean_opportunities AS deal
LEFT JOIN clean_sales_teams AS team USING (sales_agent)
LEFT JOIN clean_accounts USING (account)
LEFT JOIN clean_products USING (product)
