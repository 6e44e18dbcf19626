SELECT row_number() OVER (ORDER BY lots DESC, cpv_division)::INTEGER AS rank, *, cpv_division || ' – ' || cpv_label[1:28] AS label
FROM (SELECT cpv_division, max(cpv_name) AS cpv_label, sum(lots)::BIGINT AS lots FROM market_kpis GROUP BY ALL)
WHERE cpv_division IS NOT NULL
QUALIFY rank <= 10
