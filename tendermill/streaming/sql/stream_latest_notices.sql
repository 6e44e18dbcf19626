SELECT * FROM latest_notices
