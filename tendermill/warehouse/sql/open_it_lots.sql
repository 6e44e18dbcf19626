SELECT
    notice_publication_id, lot_id, lot_name, description, issue_date, submission_deadline_date,
    cpv_code, cpv_name, cpv_division, procurement_type, procurement_procedure, buyer_legal_type,
    lot_value_eur, buyer_name, buyer_country_code, buyer_org_ref, nb_tenders_received,
    CASE
        WHEN lot_value_eur <= 1 THEN 0
        WHEN lot_value_eur >= 5e7 THEN 10
        ELSE round(10 * log(5e7, lot_value_eur), 2)
    END AS value_proxy_score,
    expected_value AS opportunity_score, p_low_competition AS predicted_competition
FROM lots_enriched
LEFT JOIN prior_scores USING (notice_publication_id, lot_id)
WHERE notice_type = 'ContractNotice' AND cpv_division IN ('30', '48', '72')
