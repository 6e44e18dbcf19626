SELECT
    procurement_type,
    coalesce(upper(procurement_type[1:1]) || lower(procurement_type[2:]), 'Unknown') AS label,
    sum(lots)::BIGINT AS lots
FROM market_kpis
GROUP BY procurement_type
