SELECT
    tenderer_name, tenderer_country_code,
    count(DISTINCT notice_publication_id) AS awards, count(DISTINCT buyer_country_code) AS buyer_countries,
    fsum(lot_value_eur) AS total_won_eur, favg(lot_value_eur) AS avg_contract_eur,
    max(lot_value_eur) AS largest_contract_eur, list_sort(list_distinct(list(cpv_division))) AS cpv_divisions
FROM lots_enriched
WHERE notice_type = 'ContractAwardNotice' AND tenderer_name IS NOT NULL
GROUP BY ALL
