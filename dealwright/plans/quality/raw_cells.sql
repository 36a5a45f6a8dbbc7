-- Every value of the raw export as text, with its table, column and type.
SELECT 'opportunities' AS table_name, column_name, cell.*
FROM (SELECT {'value': COLUMNS(*)::VARCHAR, 'type': typeof(COLUMNS(*))} FROM opportunities)
UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'accounts', column_name, cell.*
FROM (SELECT {'value': COLUMNS(*)::VARCHAR, 'type': typeof(COLUMNS(*))} FROM accounts)
UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'sales_teams', column_name, cell.*
FROM (SELECT {'value': COLUMNS(*)::VARCHAR, 'type': typeof(COLUMNS(*))} FROM sales_teams)
UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'products', column_name, cell.*
FROM (SELECT {'value': COLUMNS(*)::VARCHAR, 'type': typeof(COLUMNS(*))} FROM products)
UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'data_dictionary', column_name, cell.*
FROM (SELECT {'value': COLUMNS(*)::VARCHAR, 'type': typeof(COLUMNS(*))} FROM data_dictionary)
UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
