WITH last_issued AS (
    SELECT DISTINCT ON (notice_publication_id) *
    FROM clean_notices
    ORDER BY
        notice_publication_id, issue_date DESC, source_file DESC,
        notice_uuid, notice_type, subtype_code, publication_date, gazette_id, language, regulatory_domain, buyer_org_ref,
        buyer_legal_type, procurement_procedure, estimated_value, estimated_currency, total_value, total_currency
)
SELECT
    lot.notice_publication_id, lot_id, lot.name AS lot_name, description,
    notice_type, subtype_code, issue_date, buyer_legal_type, procurement_procedure,
    procurement_type, status, submission_deadline_date,
    cpv_code, category.name AS cpv_name, cpv_code[1:2] AS cpv_division,
    value AS lot_value, currency AS lot_currency, if(currency = 'EUR', value, NULL) AS lot_value_eur,
    estimated_value, estimated_currency, total_value, total_currency,
    buyer_org_ref, buyer.name AS buyer_name, buyer.country_code AS buyer_country_code,
    tenderer_org_ref, winner.name AS tenderer_name, winner.country_code AS tenderer_country_code,
    nb_tenders_received
FROM clean_lots AS lot
LEFT JOIN last_issued AS notice ON notice.notice_publication_id = lot.notice_publication_id
LEFT JOIN canonical_organizations AS buyer
    ON buyer.notice_publication_id = lot.notice_publication_id AND buyer.org_ref = buyer_org_ref
LEFT JOIN canonical_organizations AS winner
    ON winner.notice_publication_id = lot.notice_publication_id AND winner.org_ref = tenderer_org_ref
LEFT JOIN cpv_codes AS category ON category.code = cpv_code
