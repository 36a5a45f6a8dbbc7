-- Won values against list prices per rep and series.
-- Uses: enrich_deals
SELECT sales_agent, product_series, count(*) AS won_deals,
       count(*) FILTER (close_value < product_list_price) AS below_list_deals,
       sum(close_value)::DOUBLE AS revenue,
       sum(product_list_price)::DOUBLE AS list_value,
       revenue / list_value AS realization,
       median(close_value::DOUBLE / product_list_price::DOUBLE) AS median_ratio,
       (sum(sum(close_value)) OVER series)::DOUBLE
           / (sum(sum(product_list_price)) OVER series)::DOUBLE AS series_realization
FROM enrich_deals
WHERE is_won AND close_value > 0 AND product_list_price > 0
GROUP BY sales_agent, product_series
WINDOW series AS (PARTITION BY product_series)
