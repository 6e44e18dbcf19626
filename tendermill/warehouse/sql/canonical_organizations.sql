SELECT DISTINCT ON (notice_publication_id, org_ref) *
FROM organizations
ORDER BY notice_publication_id, org_ref, name NULLS FIRST, city, country_code, company_id, website
