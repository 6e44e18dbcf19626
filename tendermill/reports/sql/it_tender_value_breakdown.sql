SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY total_m DESC, category)::INTEGER AS rank, category, total_m
FROM (
    SELECT 'country' AS dimension, country AS category, fsum(lot_value_eur) / 1e6 AS total_m
    FROM it_tender_ranking GROUP BY country
    UNION ALL
    SELECT 'cpv_division', cpv_division, fsum(lot_value_eur) / 1e6 FROM it_tender_ranking GROUP BY cpv_division
)
WHERE total_m IS NOT NULL
QUALIFY rank <= 10
