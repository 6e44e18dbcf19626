SELECT DISTINCT ON (notice_publication_id, lot_id)
    notice_publication_id, lot_id, lot_name, description, notice_type, issue_date, buyer_name, buyer_org_ref,
    buyer_country_code, buyer_legal_type, lot_value_eur, value_eur, submission_deadline_date, procurement_type,
    cpv_code, cpv_name, cpv_division, product_line, cpv_relevance, affinity_score,
    value_eur * (0.6 * affinity_score + 0.4 * cpv_relevance) AS pin_ev, days_old AS days_since_pin,
    affinity_score::DECIMAL(18, 9) >= 0.6 AND value_eur >= 500000 AS priority
FROM rated_it_lots
WHERE notice_type = 'PriorInformationNotice' AND value_eur > 0
ORDER BY
    notice_publication_id, lot_id, value_eur DESC, cpv_code, lot_name, lot_value_eur, description,
    submission_deadline_date, procurement_type
