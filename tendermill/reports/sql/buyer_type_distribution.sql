SELECT row_number() OVER (ORDER BY buyers DESC, buyer_type)::INTEGER AS rank, *
FROM (SELECT buyer_legal_type AS buyer_type, count(DISTINCT buyer_org_ref) AS buyers FROM notices_enriched GROUP BY ALL)
WHERE buyer_type IS NOT NULL
QUALIFY rank <= 8
