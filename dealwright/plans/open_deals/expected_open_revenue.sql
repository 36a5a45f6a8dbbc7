-- Open amounts weighted by their segments' win rates.
-- Uses: scored_deals
SELECT regional_office, product_series, deal_tier,
       count(*) AS open_deals,
       count(*) FILTER (close_value > 0) AS valued_deals,
       sum(amount)::DOUBLE AS open_amount,
       sum(amount * per_mille)::DOUBLE / 1000 AS expected_revenue,
       ifnull(sum(amount * per_mille) FILTER (is_stalled), 0)::DOUBLE / 1000
           AS stalled_expected_revenue
FROM (
    SELECT *, if(close_value > 0, close_value, ifnull(product_list_price, 0)) AS amount,
           round(segment_win_rate_pct * 10)::BIGINT AS per_mille
    FROM scored_deals
)
GROUP BY ALL
