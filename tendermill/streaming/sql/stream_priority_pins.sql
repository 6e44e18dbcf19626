SELECT notice_publication_id, lot_id, buyer_org_ref, buyer_name, buyer_country_code, issue_date, affinity_score
FROM pin_monitor
WHERE priority
