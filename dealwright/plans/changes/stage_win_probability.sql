-- The two absorption equations of each product, solved by Cramer's rule in whole numbers.
-- Uses: stage_moves
WITH stage AS (
    SELECT product, from_stage, count(*) AS moves, count(*) FILTER (to_stage = 'Won') AS wins,
           count(*) FILTER (to_stage IN ('Prospecting', 'Engaging')) AS switches
    FROM stage_moves
    WHERE product IS NOT NULL AND from_stage IN ('Prospecting', 'Engaging')
    GROUP BY ALL
)
SELECT this.product, this.from_stage, this.moves,
       if(other.moves IS NULL, this.wins / this.moves,
          ifnull((this.wins * other.moves + this.switches * other.wins)
                 / nullif(this.moves * other.moves - this.switches * other.switches, 0), 0))
           AS win_probability
FROM stage AS this
LEFT JOIN stage AS other ON this.product = other.product AND this.from_stage != other.from_stage
