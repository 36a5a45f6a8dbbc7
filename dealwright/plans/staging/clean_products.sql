-- Named products, priced in cents.
SELECT regexp_replace(COLUMNS(['product', 'series']), '^\p{Zs}+|\p{Zs}+$', '', 'g'),
       (round(p.sales_price * 100)::BIGINT * 0.01)::DECIMAL(12, 2) AS sales_price
FROM products AS p
WHERE p.product IS NOT NULL
