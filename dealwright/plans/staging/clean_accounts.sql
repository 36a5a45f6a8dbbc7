-- Named accounts. Unknown figures land in the top tiers.
SELECT regexp_replace(COLUMNS(['account', 'sector']), '^\p{Zs}+|\p{Zs}+$', '', 'g'),
       year_established,
       (round(a.revenue * 100)::BIGINT * 0.01)::DECIMAL(15, 2) AS revenue,
       employees,
       regexp_replace(COLUMNS(['office_location', 'subsidiary_of']), '^\p{Zs}+|\p{Zs}+$', '', 'g'),
       if(employees < 100, 'SMB', if(employees < 1000, 'Mid-Market', 'Enterprise'))
           AS account_size_tier,
       if(a.revenue < 1e7, 'Small', if(a.revenue <= 1e8, 'Medium', 'Large')) AS revenue_tier
FROM accounts AS a
WHERE a.account IS NOT NULL
