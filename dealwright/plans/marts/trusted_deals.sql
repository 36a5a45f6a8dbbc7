-- The raw deals that pass quarantine and have a rep.
-- Uses: quarantine_bad_deals
SELECT * EXCLUDE (copies, verdict)
FROM quarantine_bad_deals
WHERE verdict = 'accepted' AND sales_agent IS NOT NULL
