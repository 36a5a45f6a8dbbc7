-- Confidence and lift for every two products that share an owner.
-- Uses: clean_opportunities, clean_products
WITH owned AS (
    SELECT account, product, count(*) OVER (PARTITION BY product) AS owners
    FROM clean_opportunities
    WHERE is_won AND account IS NOT NULL AND product IN (SELECT product FROM clean_products)
    GROUP BY account, product
)
SELECT one.product, other.product AS other_product, one.owners,
       count(*) AS shared_owners,
       one.owners - count(*) AS prospects,
       count(*) / one.owners AS confidence,
       count(*) * (SELECT count(DISTINCT account) FROM owned) / (one.owners * other.owners) AS lift
FROM owned AS one
JOIN owned AS other ON one.account = other.account AND one.product != other.product
GROUP BY one.product, other.product, one.owners, other.owners
