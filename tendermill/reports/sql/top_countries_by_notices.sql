SELECT row_number() OVER (ORDER BY notices DESC, country)::INTEGER AS rank, *
FROM (SELECT buyer_country_code AS country, sum(notices)::BIGINT AS notices FROM market_kpis GROUP BY ALL)
WHERE country IS NOT NULL
QUALIFY rank <= 10
