-- Statistics of each column of the four core tables, given that they have rows.
-- Uses: raw_cells
SELECT table_name, column_name,
       count(*) AS row_count,
       count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       max(alike) AS top_count,
       if(type = 'VARCHAR', count(*) FILTER (regexp_matches(value, '^\p{Zs}|\p{Zs}$')), NULL)
           AS padded_count,
       if(type = 'VARCHAR', ifnull(max(length(value)), 0), NULL)::INT AS max_length,
       EXISTS (SELECT 1 FROM data_dictionary AS note
               WHERE note.table_name = cell.table_name AND note.field_name = cell.column_name
                 AND note.description IS NOT NULL) AS documented
FROM (
    SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS alike
    FROM (SELECT * REPLACE (if(type = 'DOUBLE' AND value = '-0.0', '0.0', value) AS value)
          FROM raw_cells)
    WHERE table_name != 'data_dictionary'
) AS cell
GROUP BY table_name, column_name, type
