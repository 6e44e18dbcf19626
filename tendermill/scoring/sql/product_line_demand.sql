SELECT
    product_line, notice_type,
    -- The display label of each product line.
    CASE product_line
        WHEN 'Azure' THEN 'Hosting and data platforms (Azure)'
        WHEN 'M365' THEN 'Office and teamwork software (M365)'
        WHEN 'Security' THEN 'Protection of systems and accounts (Security)'
        WHEN 'Dynamics' THEN 'Finance and customer systems (Dynamics)'
        WHEN 'General IT' THEN 'Other IT goods and services'
    END AS label,
    count(*) AS lots, fsum(lot_value_eur) AS value_eur, favg(cpv_relevance) AS avg_relevance
FROM it_lots
GROUP BY product_line, notice_type
