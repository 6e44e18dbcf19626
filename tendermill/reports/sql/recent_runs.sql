SELECT row_number() OVER (ORDER BY run_time DESC, task, status, message)::INTEGER AS rank, *
FROM run_status
QUALIFY rank <= 5
