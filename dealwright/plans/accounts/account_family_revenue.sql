-- Every deal counts for each account on the path down to its own.
-- Uses: clean_opportunities, ownership_paths
SELECT head.account, head.ultimate_parent, head.depth,
       count(DISTINCT member.account) AS family_accounts,
       ifnull(sum(close_value) FILTER (is_won AND member.account = head.account), 0)::DOUBLE
           AS own_revenue,
       count(opportunity_id) AS family_deals,
       count(*) FILTER (NOT is_closed) AS family_open_deals,
       ifnull(sum(close_value) FILTER (is_won), 0)::DOUBLE AS family_revenue
FROM ownership_paths AS head
JOIN (SELECT account, unnest(path) AS owner FROM ownership_paths) AS member
  ON member.owner = head.account
LEFT JOIN clean_opportunities AS deal ON deal.account = member.account
GROUP BY head.account, head.ultimate_parent, head.depth
