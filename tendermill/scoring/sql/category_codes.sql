SELECT
    feature, category,
    if(category IS NULL, -1, row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INTEGER AS code,
    count(*) AS lots
FROM sized_it_lots
UNPIVOT INCLUDE NULLS (
    category FOR feature IN (
        buyer_country_code, buyer_legal_type, procurement_procedure, procurement_type,
        cpv_division, cpv_group, value_bucket, notice_type
    )
)
GROUP BY feature, category
