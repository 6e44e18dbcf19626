SELECT
    lot.*, coalesce(affinity_score, 0.3) AS affinity_score,
    (max(issue_date) OVER () - issue_date)::INTEGER AS days_old
FROM it_lots AS lot
LEFT JOIN buyer_affinity USING (buyer_org_ref)
