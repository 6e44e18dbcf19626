SELECT
    primary_cpv_division AS cpv_division, criterion_type, weight_type,
    count(*) AS criteria, count(DISTINCT (notice_publication_id, lot_id)) AS lots, favg(weight) AS avg_weight
FROM (SELECT DISTINCT * FROM award_criteria)
LEFT JOIN notices_enriched USING (notice_publication_id)
GROUP BY ALL
