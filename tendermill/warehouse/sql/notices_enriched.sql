WITH leading_lots AS (
    SELECT DISTINCT ON (notice_publication_id) notice_publication_id, cpv_code
    FROM lots
    ORDER BY notice_publication_id, value DESC, lot_id NULLS FIRST, cpv_code
)
SELECT
    notice.notice_publication_id, notice_type, subtype_code, issue_date, publication_date, language, regulatory_domain,
    buyer_org_ref, buyer_legal_type, procurement_procedure,
    buyer.name AS buyer_name, buyer.country_code AS buyer_country_code, buyer.city AS buyer_city,
    estimated_value, estimated_currency, total_value, total_currency,
    cpv_code AS primary_cpv_code, category.name AS primary_cpv_name, cpv_code[1:2] AS primary_cpv_division
FROM latest_notices AS notice
LEFT JOIN leading_lots USING (notice_publication_id)
LEFT JOIN canonical_organizations AS buyer
    ON buyer.notice_publication_id = notice.notice_publication_id AND buyer.org_ref = buyer_org_ref
LEFT JOIN cpv_codes AS category ON category.code = cpv_code
