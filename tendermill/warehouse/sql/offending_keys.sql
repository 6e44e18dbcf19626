SELECT 'notices' AS table_name, 'notice_publication_id' AS column_name, 'unique' AS test,
    notice_publication_id AS value, count(*) AS rows
FROM notices WHERE notice_publication_id IS NOT NULL GROUP BY notice_publication_id HAVING count(*) > 1
UNION ALL
SELECT 'notices', 'notice_publication_id', 'not_null', notice_publication_id, count(*)
FROM notices WHERE notice_publication_id IS NULL GROUP BY notice_publication_id
UNION ALL
SELECT 'lots', 'notice_publication_id', 'not_null', notice_publication_id, count(*)
FROM lots WHERE notice_publication_id IS NULL GROUP BY notice_publication_id
