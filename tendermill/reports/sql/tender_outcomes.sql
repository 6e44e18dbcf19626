WITH identified AS (
    SELECT lot.*, known.identity_name AS buyer_identity
    FROM lots_enriched AS lot
    LEFT JOIN organization_identities AS known ON known.country_code = buyer_country_code AND known.name = buyer_name
),
awarded AS (SELECT * FROM identified WHERE notice_type = 'ContractAwardNotice')
SELECT DISTINCT ON (tender.notice_publication_id, tender.lot_id)
    tender.notice_publication_id, tender.lot_id, tender.issue_date, tender.buyer_identity, tender.buyer_country_code,
    award.notice_publication_id AS award_notice_id, award.lot_id AS award_lot_id, award.status, award.tenderer_name,
    award.tenderer_country_code, award.nb_tenders_received,
    (award.issue_date - tender.issue_date)::INTEGER AS days_to_award
FROM identified AS tender
LEFT JOIN awarded AS award
    ON award.buyer_identity = tender.buyer_identity
    AND award.buyer_country_code = tender.buyer_country_code
    AND award.lot_name = tender.lot_name
    AND award.lot_value IS NOT DISTINCT FROM tender.lot_value
    AND award.issue_date >= tender.issue_date
WHERE tender.notice_type = 'ContractNotice'
ORDER BY
    tender.notice_publication_id, tender.lot_id, days_to_award, (award.lot_id = tender.lot_id) IS NOT TRUE,
    award_notice_id, award_lot_id, award.status, award.tenderer_name, award.tenderer_country_code,
    award.nb_tenders_received
