WITH links AS (
    SELECT 'lot_notice' AS relation, notice_publication_id AS id,
        notice_publication_id IN (SELECT notice_publication_id FROM notices) AS sound
    FROM lots
    UNION ALL
    SELECT 'criterion_notice', notice_publication_id, notice_publication_id IN (SELECT notice_publication_id FROM notices)
    FROM award_criteria
    UNION ALL
    SELECT 'organization_notice', notice_publication_id, notice_publication_id IN (SELECT notice_publication_id FROM notices)
    FROM organizations
    UNION ALL
    SELECT 'criterion_lot', notice_publication_id,
        lot_id IN (SELECT lot_id FROM lots WHERE notice_publication_id = c.notice_publication_id)
    FROM award_criteria AS c WHERE lot_id IS NOT NULL
    UNION ALL
    SELECT 'notice_buyer', notice_publication_id,
        buyer_org_ref IN (SELECT org_ref FROM organizations WHERE notice_publication_id = n.notice_publication_id)
    FROM notices AS n WHERE buyer_org_ref IS NOT NULL
    UNION ALL
    SELECT 'lot_winner', notice_publication_id,
        tenderer_org_ref IN (SELECT org_ref FROM organizations WHERE notice_publication_id = l.notice_publication_id)
    FROM lots AS l WHERE tenderer_org_ref IS NOT NULL
    UNION ALL
    SELECT 'lot_category', notice_publication_id, cpv_code IN (SELECT code FROM cpv_codes)
    FROM lots WHERE cpv_code IS NOT NULL
)
SELECT
    relation, count(id) AS checked_rows,
    count(id) FILTER (sound IS NOT TRUE) AS broken_rows, count(DISTINCT id) FILTER (sound IS NOT TRUE) AS broken_notices
FROM unnest([
    'lot_notice', 'criterion_notice', 'organization_notice', 'criterion_lot', 'notice_buyer', 'lot_winner', 'lot_category'
]) AS declared(relation)
LEFT JOIN links USING (relation)
GROUP BY relation
