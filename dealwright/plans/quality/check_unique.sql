-- The key values that repeat.
-- Uses: model_keys
SELECT relation, column_name, value, count(*) AS n_records
FROM model_keys
WHERE value IS NOT NULL
GROUP BY ALL
HAVING n_records > 1
