SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY pin_ev_m DESC, category)::INTEGER AS rank, category, pin_ev_m
FROM (
    SELECT 'country' AS dimension, country AS category, round(fsum(pin_ev_m), 2) AS pin_ev_m FROM pin_ranking GROUP BY country
    UNION ALL
    SELECT 'product_line', product_line, round(fsum(pin_ev_m), 2) FROM pin_ranking GROUP BY product_line
)
QUALIFY rank <= 12 OR dimension = 'product_line'
