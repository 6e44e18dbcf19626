SELECT 'clean_notices' AS model, 'bronze' AS layer, 'view' AS materialized, count(*) AS row_count, NULL::DOUBLE AS value_eur
FROM clean_notices
UNION ALL SELECT 'clean_lots', 'bronze', 'view', count(*), NULL FROM clean_lots
UNION ALL SELECT 'award_criteria', 'bronze', 'view', count(*), NULL FROM award_criteria
UNION ALL SELECT 'organizations', 'bronze', 'view', count(*), NULL FROM organizations
UNION ALL SELECT 'staged_notices', 'silver', 'view', count(*), NULL FROM notices
UNION ALL SELECT 'lots_enriched', 'silver', 'table', count(*), fsum(lot_value_eur) FROM lots_enriched
UNION ALL SELECT 'notices_enriched', 'silver', 'table', count(*), NULL FROM notices_enriched
UNION ALL SELECT 'market_kpis', 'gold', 'table', count(*), fsum(total_value_eur) FROM market_kpis
UNION ALL SELECT 'open_it_lots', 'gold', 'table', count(*), fsum(lot_value_eur) FROM open_it_lots
UNION ALL SELECT 'award_summary', 'gold', 'view', count(*), fsum(total_won_eur) FROM award_summary
