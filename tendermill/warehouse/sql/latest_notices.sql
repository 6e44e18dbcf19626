SELECT DISTINCT ON (notice_publication_id) *
FROM clean_notices
ORDER BY
    notice_publication_id, issue_date DESC, publication_date DESC, source_file DESC,
    notice_uuid, notice_type, subtype_code, gazette_id, language, regulatory_domain, buyer_org_ref, buyer_legal_type,
    procurement_procedure, estimated_value, estimated_currency, total_value, total_currency
