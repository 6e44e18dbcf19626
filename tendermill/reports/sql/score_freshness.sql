SELECT
    run_time, status,
    CASE
        WHEN regexp_full_match(run_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
        THEN epoch(TIMESTAMP '2026-05-16 08:00:00' - try_strptime(run_time, '%Y-%m-%dT%H:%M:%S')) / 3600
    END AS hours_old,
    CASE WHEN status = 'FAILED' THEN 'failed' WHEN hours_old > 48 THEN 'stale' ELSE 'ok' END AS state,
    if(state = 'failed', message[1:200], NULL) AS error
FROM recent_runs
WHERE rank = 1
