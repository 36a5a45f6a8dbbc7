-- The won deals that brought nothing.
-- Uses: clean_opportunities
SELECT * FROM clean_opportunities WHERE is_won AND close_value <= 0
