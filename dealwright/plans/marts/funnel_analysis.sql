-- The funnel of the deals that have a cohort month.
-- Uses: funnel_with_undated
SELECT * FROM funnel_with_undated WHERE engage_cohort_month IS NOT NULL
