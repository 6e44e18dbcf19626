WITH aged AS (SELECT *, max(issue_date) OVER () - issue_date AS age FROM notice_volume_by_date),
periods AS (
    SELECT 'last_30_days' AS period, * FROM aged WHERE age <= 30
    UNION ALL SELECT 'last_90_days', * FROM aged WHERE age <= 90
    UNION ALL SELECT 'all_time', * FROM aged
)
SELECT period, issue_date, notices, sum(notices) OVER (PARTITION BY period ORDER BY issue_date)::BIGINT AS cumulative
FROM periods
