SELECT row_number() OVER (ORDER BY buyers DESC, country)::INTEGER AS rank, *
FROM (SELECT buyer_country_code AS country, count(DISTINCT buyer_org_ref) AS buyers FROM notices_enriched GROUP BY ALL)
WHERE country IS NOT NULL
QUALIFY rank <= 15
