-- Named reps, with every column trimmed.
SELECT regexp_replace(COLUMNS(*), '^\p{Zs}+|\p{Zs}+$', '', 'g')
FROM sales_teams AS t
WHERE t.sales_agent IS NOT NULL
