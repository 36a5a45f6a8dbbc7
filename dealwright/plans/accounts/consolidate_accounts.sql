-- One record per cluster of names, by majority, with the deals of its own and of recovered names.
-- Uses: clean_accounts, clean_opportunities, duplicate_account_clusters, similar_names
WITH voted AS (
    SELECT *,
           count(sector) OVER (PARTITION BY canonical_account, sector) AS sector_votes,
           count(year_established) OVER (PARTITION BY canonical_account, year_established)
               AS year_votes,
           count(revenue) OVER (PARTITION BY canonical_account, revenue) AS revenue_votes,
           count(employees) OVER (PARTITION BY canonical_account, employees) AS employee_votes,
           count(office_location) OVER (PARTITION BY canonical_account, office_location)
               AS location_votes,
           count(subsidiary_of) OVER (PARTITION BY canonical_account, subsidiary_of) AS owner_votes
    FROM clean_accounts JOIN duplicate_account_clusters USING (account)
), master AS (
    SELECT canonical_account, count(*) AS records,
           first(sector ORDER BY sector_votes DESC, sector DESC) AS sector,
           first(year_established ORDER BY year_votes DESC, year_established DESC)
               AS year_established,
           first(revenue ORDER BY revenue_votes DESC, revenue DESC) AS revenue,
           first(employees ORDER BY employee_votes DESC, employees DESC) AS employees,
           first(office_location ORDER BY location_votes DESC, office_location DESC)
               AS office_location,
           first(subsidiary_of ORDER BY owner_votes DESC, subsidiary_of DESC) AS subsidiary_of
    FROM voted
    GROUP BY canonical_account
), mapped AS (
    SELECT account, canonical_account, false AS recovered FROM duplicate_account_clusters
    UNION ALL
    SELECT name.account, min(canonical_account), true
    FROM similar_names AS name
    JOIN duplicate_account_clusters AS cluster ON cluster.account = name.similar_account
    WHERE NOT listed
    GROUP BY name.account
    HAVING count(DISTINCT canonical_account) = 1
), totals AS (
    SELECT canonical_account, count(*) AS deals, count(*) FILTER (recovered) AS recovered_deals,
           sum(close_value) FILTER (is_won) AS won_revenue
    FROM clean_opportunities JOIN mapped USING (account)
    GROUP BY canonical_account
)
SELECT canonical_account AS account, records, sector, year_established, revenue, employees,
       office_location, subsidiary_of,
       if(employees < 100, 'SMB', if(employees < 1000, 'Mid-Market', 'Enterprise'))
           AS account_size_tier,
       if(revenue < 1e7, 'Small', if(revenue <= 1e8, 'Medium', 'Large')) AS revenue_tier,
       ifnull(deals, 0) AS deals, ifnull(recovered_deals, 0) AS recovered_deals,
       ifnull(won_revenue, 0)::DOUBLE AS won_revenue
FROM master LEFT JOIN totals USING (canonical_account)
