SELECT count(*) AS landed, count(*) - count(p.path) AS done, count(p.path) AS new
FROM notice_files AS f
LEFT JOIN pending_files AS p ON p.path = f.path
WHERE ends_with(f.path, '.xml')
