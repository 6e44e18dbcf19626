SELECT
    notice_publication_id, lot_id,
    CASE WHEN nb_tenders_received > 7 THEN 'High' WHEN nb_tenders_received > 2 THEN 'Medium' ELSE 'Low' END AS label,
    ln(1 + greatest(value_eur, 0)) AS log_value, cpv_relevance, affinity_score, cpv_division, cpv_group,
    coalesce(buyer_country_code, 'UNKNOWN') AS buyer_country_code,
    coalesce(procurement_procedure, 'UNKNOWN') AS procurement_procedure,
    coalesce(buyer_legal_type, 'UNKNOWN') AS buyer_legal_type
FROM rated_it_lots
WHERE notice_type = 'ContractAwardNotice' AND nb_tenders_received > 0
