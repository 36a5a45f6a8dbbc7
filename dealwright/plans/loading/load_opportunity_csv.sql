-- The status of every line after a header, and the typed deal of each loaded one.
-- Uses: csv_fields
WITH judged AS (
    SELECT line_id, file_name, line_no,
           CASE WHEN file_name NOT IN (
                    SELECT file_name FROM opportunity_csv
                    WHERE line_no = 1 AND line_text = 'opportunity_id,sales_agent,product,account,'
                        || 'deal_stage,engage_date,close_date,close_value') THEN 'bad_header'
                WHEN len(fields) IS DISTINCT FROM 8 THEN 'bad_shape'
                WHEN NOT regexp_full_match(fields[8], '(-?[0-9]+(\.[0-9]+)?)?') THEN 'bad_value'
                WHEN list_bool_or([day != '' AND (length(day) != 10
                                   OR try_cast(day AS DATE)::VARCHAR IS DISTINCT FROM day)
                                   FOR day IN fields[6:7]]) THEN 'bad_value'
                ELSE 'loaded'
           END AS status,
           [nullif(field, '') FOR field IN fields] AS fields
    FROM csv_fields
    WHERE line_no > 1
)
SELECT line_id, file_name, line_no, status,
       deal[1] AS opportunity_id, deal[2] AS sales_agent, deal[3] AS product, deal[4] AS account,
       deal[5] AS deal_stage, deal[6]::DATE AS engage_date, deal[7]::DATE AS close_date,
       deal[8]::DOUBLE AS close_value
FROM (SELECT *, if(status = 'loaded', fields, NULL) AS deal FROM judged)
