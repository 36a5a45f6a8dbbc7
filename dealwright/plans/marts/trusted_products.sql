-- The products that have exactly one distinct clean row.
-- Uses: clean_products
SELECT * FROM (SELECT DISTINCT * FROM clean_products)
QUALIFY count(*) OVER (PARTITION BY product) = 1
