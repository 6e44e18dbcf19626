WITH declared AS (
    SELECT 'notices' AS table_name, unnest(['unique', 'not_null']) AS test, count(*) AS checked_rows FROM notices
    UNION ALL SELECT 'lots', 'not_null', count(*) FROM lots
)
SELECT
    table_name, 'notice_publication_id' AS column_name, test, checked_rows,
    count(rows) AS failures, coalesce(sum(rows), 0)::BIGINT AS failing_rows, count(rows) = 0 AS passed
FROM declared
LEFT JOIN offending_keys USING (table_name, test)
GROUP BY table_name, test, checked_rows
