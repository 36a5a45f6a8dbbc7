-- The whole book is rebuilt at each of seven month borders, and neighbouring books are compared.
-- Uses: clean_opportunities, clean_updates
WITH border AS (
    SELECT unnest(generate_series(DATE '2025-07-01', DATE '2026-01-01', INTERVAL 1 MONTH))
               AS instant
), changed AS (
    SELECT instant, opportunity_id, is_delete, is_closed, is_won, close_value
    FROM border JOIN clean_updates ON epoch_us(updated_at) < epoch_us(instant)
    QUALIFY row_number() OVER (PARTITION BY instant, opportunity_id
                               ORDER BY updated_at DESC, update_id DESC) = 1
), book AS (
    SELECT instant, opportunity_id, bool_or(NOT is_closed) AS is_open, bool_or(is_won) AS is_won,
           sum(if(is_closed, 0, close_value)) AS value
    FROM (
        SELECT * FROM changed WHERE NOT is_delete
        UNION ALL BY NAME
        SELECT * FROM (SELECT * FROM border CROSS JOIN clean_opportunities)
        ANTI JOIN changed USING (instant, opportunity_id)
    )
    GROUP BY ALL
)
SELECT strftime(ifnull(before.instant, after.instant - INTERVAL 1 MONTH), '%Y-%m') AS report_month,
       CASE WHEN before.is_open IS NULL THEN 'created'
            WHEN NOT before.is_open THEN 'reopened'
            WHEN after.is_open IS NULL THEN 'deleted'
            WHEN NOT after.is_open THEN if(after.is_won, 'won', 'lost')
            ELSE ['decreased', 'unchanged', 'increased'][sign(after.value - before.value) + 2]
       END AS movement,
       count(*) AS deals,
       ifnull(sum(before.value), 0)::DOUBLE AS opening_value,
       ifnull(sum(after.value), 0)::DOUBLE AS closing_value
FROM book AS before
FULL JOIN book AS after
       ON before.opportunity_id = after.opportunity_id
      AND before.instant + INTERVAL 1 MONTH = after.instant
WHERE (before.is_open OR after.is_open) AND report_month BETWEEN '2025-07' AND '2025-12'
GROUP BY report_month, movement
