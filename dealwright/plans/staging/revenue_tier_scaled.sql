-- Revenue tiers before and after figures in millions are converted to dollars.
SELECT regexp_replace(a.account, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS account,
       if(revenue >= 0 AND revenue < 1e5, revenue * 1e6, revenue) AS revenue_dollars,
       if(revenue < 1e7, 'Small', if(revenue <= 1e8, 'Medium', 'Large')) AS unscaled_tier,
       if(revenue_dollars < 1e7, 'Small', if(revenue_dollars <= 1e8, 'Medium', 'Large'))
           AS revenue_tier
FROM accounts AS a
WHERE a.account IS NOT NULL
