-- The published opportunities, without the three columns that depend on the trained model.
SELECT DISTINCT ON (notice_publication_id, lot_id)
    notice_publication_id, lot_id, lot_name, buyer_name, buyer_org_ref, buyer_country_code,
    cpv_division, cpv_code, product_line, issue_date, value_eur, affinity_score, cpv_relevance
FROM rated_it_lots
WHERE notice_type IN ('ContractNotice', 'PriorInformationNotice') AND value_eur > 0 AND days_old <= 90
ORDER BY notice_publication_id, lot_id, value_eur DESC, cpv_code, lot_name
