-- The narrowest type that fits all filled fields of each file's columns.
-- Uses: csv_fields
WITH cell AS (
    SELECT file_name, line_no, line_id, len(fields) AS width,
           generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS field
    FROM csv_fields
), header AS (
    SELECT file_name, width, column_no, field AS column_name
    FROM cell
    WHERE line_no = 1
    QUALIFY line_id = min(line_id) OVER (PARTITION BY file_name)
)
SELECT file_name, column_no, column_name,
       CASE WHEN bool_and(regexp_full_match(field, '-?[0-9]{1,18}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
            WHEN bool_and(length(field) = 10
                          AND ifnull(try_cast(field AS DATE)::VARCHAR, '') = field) THEN 'date'
            ELSE 'string'
       END AS inferred_type,
       count(field) AS filled
FROM header
LEFT JOIN (SELECT * FROM cell WHERE line_no > 1 AND field != '') USING (file_name, width, column_no)
GROUP BY file_name, column_no, column_name
