SELECT DISTINCT ON (pin.notice_publication_id)
    pin.notice_publication_id, pin.buyer_name, pin.buyer_country_code, pin.primary_cpv_code, pin.issue_date,
    tender.notice_publication_id AS tender_notice_id, (tender.issue_date - pin.issue_date)::INTEGER AS lead_days
FROM notices_enriched AS pin
LEFT JOIN notices_enriched AS tender
    ON tender.notice_type = 'ContractNotice'
    AND tender.buyer_name = pin.buyer_name
    AND tender.buyer_country_code = pin.buyer_country_code
    AND tender.primary_cpv_code = pin.primary_cpv_code
    AND tender.issue_date >= pin.issue_date
WHERE pin.notice_type = 'PriorInformationNotice'
ORDER BY pin.notice_publication_id, lead_days, tender_notice_id
