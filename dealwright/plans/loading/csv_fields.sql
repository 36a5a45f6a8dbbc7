-- Each delivered line with its unquoted fields, or with null if it is malformed.
SELECT *,
       if(regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+'),
          [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
           FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)],
          NULL) AS fields
FROM opportunity_csv
