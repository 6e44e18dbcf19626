-- The product line and relevance of each category group.
WITH portfolio(served, product_line, cpv_relevance) AS (
    VALUES
        ('480', 'General IT', 0.5), ('481', 'Dynamics', 0.9), ('482', 'Azure', 1.0), ('483', 'Azure', 1.0),
        ('484', 'M365', 1.0), ('485', 'M365', 0.9), ('486', 'Security', 1.0), ('487', 'General IT', 0.5),
        ('488', 'General IT', 0.3), ('489', 'General IT', 0.4),
        ('720', 'General IT', 0.6), ('721', 'Azure', 0.9), ('722', 'Azure', 1.0), ('723', 'Azure', 0.9),
        ('724', 'Azure', 0.8), ('725', 'Security', 1.0), ('726', 'M365', 0.9), ('727', 'Dynamics', 0.8),
        ('728', 'General IT', 0.5)
)
SELECT
    lot.*, cpv_code[1:3] AS cpv_group, coalesce(lot_value_eur, estimated_value) AS value_eur,
    coalesce(product_line, 'General IT') AS product_line, coalesce(cpv_relevance, 0.3)::DOUBLE AS cpv_relevance
FROM lots_enriched AS lot
LEFT JOIN portfolio ON served = cpv_code[1:3]
WHERE cpv_division IN ('30', '48', '72')
