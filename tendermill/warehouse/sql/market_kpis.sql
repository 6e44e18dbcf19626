SELECT
    issue_date, notice_type, buyer_country_code, cpv_division, max(cpv_name) AS cpv_name, procurement_type,
    count(DISTINCT notice_publication_id) AS notices, count(*) AS lots,
    fsum(lot_value_eur) AS total_value_eur, favg(lot_value_eur) AS avg_lot_value_eur
FROM lots_enriched
WHERE issue_date IS NOT NULL
GROUP BY ALL
