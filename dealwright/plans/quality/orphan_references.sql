-- The names on deals that are not listed exactly once.
-- Uses: listed_names, names_on_deals
WITH used AS (
    SELECT dimension, name, count(*) AS deals,
           ifnull(sum(close_value) FILTER (is_won), 0)::DOUBLE AS won_revenue
    FROM names_on_deals
    WHERE name IS NOT NULL
    GROUP BY ALL
), matched AS (
    SELECT *, (SELECT count(*) FROM listed_names AS l
               WHERE l.dimension = used.dimension AND l.name = used.name) AS matches
    FROM used
)
SELECT dimension, name, if(matches = 0, 'missing', 'repeated') AS problem, matches, deals,
       won_revenue
FROM matched
WHERE matches != 1
