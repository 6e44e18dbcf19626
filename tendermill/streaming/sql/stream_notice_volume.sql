SELECT publication_date, notice_type, count(DISTINCT notice_publication_id) AS notices, count(*) AS deliveries
FROM clean_notices
GROUP BY ALL
