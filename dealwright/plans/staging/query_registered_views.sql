-- Listed reps, accounts and products without a won deal.
-- Uses: listed_names, names_on_deals
SELECT dimension, name,
       count(*) FILTER (NOT is_closed) AS open_deals,
       count(*) FILTER (is_closed) AS lost_deals
FROM (SELECT DISTINCT * FROM listed_names)
LEFT JOIN names_on_deals USING (dimension, name)
GROUP BY ALL
HAVING count(*) FILTER (is_won) = 0
