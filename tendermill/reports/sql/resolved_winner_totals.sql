SELECT
    if(tenderer_country_code IS NULL, tenderer_name, known.identity_name) AS identity_name, tenderer_country_code AS country,
    count(DISTINCT tenderer_name) AS spellings, count(DISTINCT notice_publication_id) AS awards, count(*) AS lots,
    fsum(lot_value_eur) AS total_won_eur
FROM lots_enriched
LEFT JOIN organization_identities AS known ON known.country_code = tenderer_country_code AND known.name = tenderer_name
WHERE notice_type = 'ContractAwardNotice' AND tenderer_name IS NOT NULL
GROUP BY ALL
