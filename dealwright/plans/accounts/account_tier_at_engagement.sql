-- Each deal with the last revision of its account on or before its engage date.
-- Uses: clean_opportunities
WITH revision AS (
    SELECT revision_id, valid_from,
           regexp_replace(COLUMNS(['account', 'sector']), '^\p{Zs}+|\p{Zs}+$', '', 'g'),
           if(employees < 100, 'SMB', if(employees < 1000, 'Mid-Market', 'Enterprise'))
               AS account_size_tier,
           if(revenue < 1e7, 'Small', if(revenue <= 1e8, 'Medium', 'Large')) AS revenue_tier
    FROM account_revisions
), daily AS (
    SELECT * FROM revision
    QUALIFY revision_id = max(revision_id) OVER (PARTITION BY account, valid_from)
)
SELECT opportunity_id, deal.account, engage_date, is_won, revision_id, sector, account_size_tier,
       revenue_tier
FROM clean_opportunities AS deal
ASOF LEFT JOIN daily ON deal.account = daily.account AND engage_date >= valid_from
