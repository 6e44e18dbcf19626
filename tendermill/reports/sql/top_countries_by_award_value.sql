SELECT row_number() OVER (ORDER BY awarded_m DESC, country)::INTEGER AS rank, *
FROM (
    SELECT buyer_country_code AS country, round((fsum(total_value_eur) / 1e6)::DECIMAL(38, 9), 2)::DOUBLE AS awarded_m
    FROM market_kpis
    WHERE notice_type = 'ContractAwardNotice'
    GROUP BY ALL
)
WHERE country IS NOT NULL AND awarded_m IS NOT NULL
QUALIFY rank <= 10
