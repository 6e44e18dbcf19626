SELECT row_number() OVER (ORDER BY total_spend_m DESC, buyer_name, country, buyer_type)::INTEGER AS rank, *
FROM (
    SELECT
        buyer_name, buyer_country_code AS country, buyer_legal_type AS buyer_type,
        count(DISTINCT notice_publication_id) AS tenders,
        round((fsum(lot_value_eur) / 1e6)::DECIMAL(38, 9), 2)::DOUBLE AS total_spend_m,
        round((favg(lot_value_eur) / 1e3)::DECIMAL(38, 9))::DOUBLE AS avg_spend_k
    FROM lots_enriched
    GROUP BY ALL
)
WHERE buyer_name IS NOT NULL
